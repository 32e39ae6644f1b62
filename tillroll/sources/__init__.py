"""Readers and writers: Parquet tables, uploaded CSV, Parquet folders, JDBC."""
