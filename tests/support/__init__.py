"""Shared test utilities: synthetic data, comparison helpers and pure Python reference jobs."""
