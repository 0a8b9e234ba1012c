SELECT season, round, driver_id, stop, race_name, race_date, race_time, race_time_millis, race_url, circuit_id,
    circuit_name, circuit_url, circuit_lat, circuit_long, circuit_locality, circuit_country, lap, pit_stop_time,
    duration, (1000 * duration)::BIGINT AS duration_millis
FROM pit_stop_entries JOIN race_headers USING (doc_id, season)
WHERE driver_id IS NOT NULL AND stop IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round, driver_id, stop ORDER BY ordinal) = 1
