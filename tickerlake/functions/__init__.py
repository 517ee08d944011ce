"""Column-level functions: dates, narrowing casts and header names."""
