SELECT race_key, driver_key, lap, lap_time_seconds, pace_delta_pct, pit_stop, collective_event, comparable
FROM paced_laps JOIN gold_dim_race USING (season, round) JOIN gold_dim_driver USING (driver_id)
