"""Readers and writers: named Parquet tables, topic records, JDBC tables."""
