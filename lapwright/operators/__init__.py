"""Domain-independent distributed operators: row numbering, quantiles, ranks, joins and data quality checks."""
