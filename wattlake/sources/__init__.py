"""Readers and writers for Parquet tables, CSV, the response archive, JDBC and the price service."""
