SELECT race_key, driver_key, count(*) AS stint_count, count(DISTINCT compound) AS compound_count,
    max(compound) FILTER (stint = 1) AS first_compound,
    first(compound ORDER BY on_compound DESC, compound) FILTER (compound IS NOT NULL) AS main_compound,
    avg(observed_laps) AS mean_stint_laps
FROM (SELECT *, sum(observed_laps) OVER (PARTITION BY race_key, driver_key, compound) AS on_compound FROM gold_fact_stints)
GROUP BY ALL
