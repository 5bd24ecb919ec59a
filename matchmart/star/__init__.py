"""Build the star schema from feeds, store it and query it with SQL."""
