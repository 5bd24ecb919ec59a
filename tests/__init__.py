"""Tests for the matchmart library."""
