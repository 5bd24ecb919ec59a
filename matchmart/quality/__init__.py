"""Data quality checks for raw and staged data, and audits for issues the warehouse does not surface."""
