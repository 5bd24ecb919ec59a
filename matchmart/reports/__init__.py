"""Report tables for the club dashboard."""
