"""Readers and writers for input folders, Parquet tables, result files and versioned tables."""
