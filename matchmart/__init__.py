"""Spark pipelines that build per-club warehouses, reports and models from football feeds."""
