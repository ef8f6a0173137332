"""Readers and writers: Parquet, CSV, JSON, JDBC and catalog tables."""
