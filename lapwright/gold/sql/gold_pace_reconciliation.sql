SELECT race_key, driver_key, pace_pct, median(pace_delta_pct) FILTER (comparable) AS recomputed_pace_pct,
    analysed_laps, count(*) FILTER (comparable) AS comparable_laps, available_laps, count(*) AS lap_rows,
    coalesce(abs(pace_pct - recomputed_pace_pct) > 1e-9, (pace_pct IS NULL) != (recomputed_pace_pct IS NULL))
        AS pace_differs,
    analysed_laps != comparable_laps AS analysed_differs, available_laps != lap_rows AS available_differs
FROM gold_fact_driver_race JOIN gold_fact_laps USING (race_key, driver_key)
GROUP BY race_key, driver_key, pace_pct, analysed_laps, available_laps
