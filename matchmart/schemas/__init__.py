"""Schema definitions for the raw feeds and the star schema tables."""
