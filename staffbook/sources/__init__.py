"""Readers: text export and lookup files, Parquet tables, the line parser and the department lookup."""
