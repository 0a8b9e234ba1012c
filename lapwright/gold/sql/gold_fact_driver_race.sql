WITH details AS (
    SELECT race_key, driver_key, median(pace_delta_pct) AS pace_pct, count(pace_delta_pct) AS deltas,
        count(pit_stop) AS lap_rows, count(stop) AS stops,
        median(duration_seconds) FILTER (duration_seconds <= 60) AS pit_median_seconds,
        count(stint) AS stints, count(DISTINCT compound) AS compounds
    FROM (FROM gold_fact_laps UNION ALL BY NAME FROM gold_fact_pit_stops UNION ALL BY NAME FROM gold_fact_stints)
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY race_key, driver_key) AS driver_race_key, race_key, driver_key, team_key,
    grid, finish_position, status, points, laps, r.race_time, race_time_millis,
    grid - finish_position AS positions_gained, pace_pct,
    coalesce(deltas, 0) AS analysed_laps, coalesce(lap_rows, 0) AS available_laps,
    100 * deltas / nullif(lap_rows, 0) AS pace_coverage_pct, analysed_laps < 20 AS reduced_sample,
    coalesce(stops, 0) AS pit_count, pit_median_seconds,
    coalesce(stints, 0) AS stint_count, coalesce(compounds, 0) AS compound_count
FROM race_results r
JOIN gold_dim_race USING (season, round)
JOIN gold_dim_driver USING (driver_id)
LEFT JOIN gold_dim_team USING (constructor_id)
LEFT JOIN details USING (race_key, driver_key)
