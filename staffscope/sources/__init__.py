"""Readers and writers at the edges of the jobs: Parquet tables, CSV files,
staged assessment files and JDBC databases."""
