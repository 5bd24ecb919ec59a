"""Flattened views of the nested feeds and the API log."""
