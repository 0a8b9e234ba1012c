SELECT season, round, lap, driver_id, race_name, race_date, race_time, race_time_millis, total_laps, circuit_id,
    circuit_name, circuit_url, circuit_lat, circuit_long, circuit_locality, circuit_country, track_position, lap_time,
    lap_time_seconds, (1000 * lap_time_seconds)::BIGINT AS lap_time_millis
FROM lap_entries JOIN race_headers USING (doc_id, season)
WHERE lap IS NOT NULL AND driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, round, lap, driver_id ORDER BY track_position NULLS LAST, lap_ordinal, ordinal) = 1
