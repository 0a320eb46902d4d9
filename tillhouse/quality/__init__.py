"""Data quality checks for sources, loads and stored tables."""
