"""Data quality profiles of the silver tables: coverage, nulls, duplicate keys and orphan records."""
