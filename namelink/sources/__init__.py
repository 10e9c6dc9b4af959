"""Readers and writers: Parquet tables, delivered files, CSV exports, databases and naming models."""
