"""Parquet storage with atomic writes, and scratch space for intermediate data."""
