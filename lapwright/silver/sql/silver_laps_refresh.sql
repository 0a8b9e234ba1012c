SELECT season, round, lap, driver_id, race_name, race_date, circuit_id, total_laps, track_position, lap_time_seconds,
    true AS refreshed
FROM silver_laps
UNION ALL BY NAME
SELECT *, false AS refreshed FROM lap_times ANTI JOIN silver_laps USING (season, round)
