WITH keyed AS (
    SELECT table_name, count(*) AS n, count(DISTINCT content) AS variants
    FROM silver_rows GROUP BY table_name, season, round, row_key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (n > 1) AS duplicate_groups,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_involved, rows_involved - duplicate_groups AS surplus_rows,
    count(*) FILTER (variants > 1) AS conflicting_groups
FROM silver_table_names LEFT JOIN keyed USING (table_name)
GROUP BY table_name
