"""Readers for the raw sources: Parquet tables, JSON lines, CSV and stored web pages."""
