"""Readers and writers: web pages, ZIP archives, CSV files, JDBC and the Parquet warehouse."""
