"""Readers: Parquet tables, delivered CSV files, and raw delivered lines."""
