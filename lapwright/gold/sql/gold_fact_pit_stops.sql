SELECT race_key, driver_key, stop, lap, duration AS duration_seconds, duration <= 60 AS conventional,
    duration > 60 AS extreme
FROM pit_stops JOIN gold_dim_race USING (season, round) JOIN gold_dim_driver USING (driver_id)
