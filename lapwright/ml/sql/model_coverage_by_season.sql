WITH counted AS (
    SELECT season, feature, feature_group, count(*) AS row_count, count(*) FILTER (won) AS wins, count(cell) AS filled,
        100 * filled / row_count AS filled_pct
    FROM feature_values GROUP BY feature, feature_group, ROLLUP (season)
)
SELECT *, min(filled_pct) OVER own_group AS group_min_pct, max(filled_pct) OVER own_group AS group_max_pct,
    bool_or(feature IN ('pace_pct', 'first_compound', 'air_temp_mean') AND filled_pct < 80) OVER (PARTITION BY season)
        AS low_coverage
FROM counted
WINDOW own_group AS (PARTITION BY season, feature_group)
