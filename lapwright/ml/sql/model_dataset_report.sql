SELECT season, count(*) AS row_count, count(DISTINCT season) AS seasons, count(DISTINCT race_key) AS races,
    count(DISTINCT driver_key) AS drivers, count(*) - count(DISTINCT (race_key, driver_key)) AS repeated_driver_races,
    count(*) - count(DISTINCT driver_race_key) AS repeated_keys, count(*) - count(won) AS null_targets,
    count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS non_wins, 100 * avg(won::INT) AS win_pct,
    29 AS column_count, true AS has_target, false AS has_position
FROM model_dataset
GROUP BY ROLLUP (season)
