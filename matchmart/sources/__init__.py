"""Readers and writers for input tables, JSON, CSV, versioned directories and relational databases."""
