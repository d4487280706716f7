"""Readers and writers for CSV extracts, Parquet datasets, load stages and catalog tables."""
