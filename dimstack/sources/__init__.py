"""Readers of the raw tables and the Parquet storage of derived tables."""
