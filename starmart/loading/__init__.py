"""Bulk loading of staged CSV and Parquet into warehouse tables, with reporting of rejected records."""
