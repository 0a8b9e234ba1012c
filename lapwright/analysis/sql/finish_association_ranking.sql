WITH cells AS (
    SELECT DISTINCT circuit_id,
        unnest(['grid', 'pace_pct', 'pit_count', 'pit_median_seconds', 'stint_count', 'compound_count']) AS variable_x
    FROM race_results
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM combined_pairs WHERE variable_y = 'finish_position'
    WINDOW by_x AS (PARTITION BY circuit_id, variable_x ORDER BY round(x, 9)),
        by_y AS (PARTITION BY circuit_id, variable_x ORDER BY y)
)
SELECT circuit_id, variable_x AS variable_name, count(x) AS n, nullif(corr(x_rank, y_rank), 'nan') AS spearman,
    abs(spearman) AS magnitude,
    (row_number() OVER (PARTITION BY circuit_id ORDER BY round(magnitude, 9) DESC NULLS LAST, variable_x))::INT AS place
FROM cells LEFT JOIN ranked USING (circuit_id, variable_x)
GROUP BY circuit_id, variable_x
