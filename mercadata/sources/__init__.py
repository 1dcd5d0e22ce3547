"""Readers and writers at the edges of the jobs: Parquet layers, lookups and JDBC."""
