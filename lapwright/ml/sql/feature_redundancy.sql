WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, round(a.v, 9) AS x, round(b.v, 9) AS y
    FROM feature_values a JOIN feature_values b USING (driver_race_key)
    WHERE a.place < b.place AND b.place <= 15 AND a.v + b.v IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY feature_a, feature_b ORDER BY x), by_y AS (PARTITION BY feature_a, feature_b ORDER BY y)
)
SELECT feature_a, feature_b, count(*) AS n, nullif(corr(x_rank, y_rank), 'nan') AS spearman, abs(spearman) AS abs_spearman
FROM ranked
GROUP BY feature_a, feature_b
HAVING abs_spearman >= 0.70
