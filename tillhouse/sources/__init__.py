"""Data sources: store tables, store databases, review files and the load configuration."""
