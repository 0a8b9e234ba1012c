-- The exact numbers of rows, values and distinct values in every column of the silver tables.
SELECT table_name, column_name, count(*) AS row_count, count(cell) AS filled, count(DISTINCT cell) AS distinct_values
FROM (SELECT table_name, unnest(json_keys(content)) AS column_name, unnest(content ->> '$.*') AS cell FROM silver_rows)
GROUP BY ALL
