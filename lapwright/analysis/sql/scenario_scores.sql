SELECT race_key, driver_key, season, grid, pace_pct, pit_median_seconds, coalesce(finish_position = 1, false) AS won,
    30 * least(greatest((20 - grid) / 19, 0), 1) + 45 * least(greatest((3 - pace_pct) / 6, 0), 1)
        + 25 * least(greatest((30 - pit_median_seconds) / 10, 0), 1) AS score,
    1 + len([l FOR l IN [3, 6, 10, 15] IF grid > l])::INT AS grid_band,
    1 + len([l FOR l IN [-1.5, -0.8, 0, 0.8] IF round(pace_pct, 9) > l])::INT AS pace_band,
    1 + len([l FOR l IN [22.5, 23, 23.5] IF round(pit_median_seconds, 9) > l])::INT AS pit_band
FROM gold_fact_driver_race JOIN gold_dim_race USING (race_key)
WHERE grid > 0 AND pace_pct IS NOT NULL AND pit_median_seconds IS NOT NULL
