"""Readers: Parquet tables, raw delimited lines, text, ORC/Parquet globs, JDBC."""
