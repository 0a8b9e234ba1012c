SELECT table_name, column_name, row_count - filled AS null_rows, row_count, 100 * null_rows / row_count AS null_pct
FROM silver_column_counts
WHERE filled < row_count
