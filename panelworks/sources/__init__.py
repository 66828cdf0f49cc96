"""Readers and writers: input tables, CSV files, archives, download pages, Parquet stores and SQL databases."""
