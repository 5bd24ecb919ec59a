"""Rerunnable batch jobs that extract, transform, load and publish data."""
