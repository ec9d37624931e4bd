"""Readers for the raw inputs: Parquet tables, CSV/TSV exports and image files."""
