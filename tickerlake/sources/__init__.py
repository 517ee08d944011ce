"""Scans and sinks: object listings, Parquet and CSV files, zip archives,
lake writes and catalog registration."""
