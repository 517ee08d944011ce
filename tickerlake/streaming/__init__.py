"""Incremental and streaming jobs over files as they land."""
