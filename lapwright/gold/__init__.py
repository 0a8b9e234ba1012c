"""Gold-layer star schema: three dimension tables, five fact tables and the data quality checks run before publishing."""
