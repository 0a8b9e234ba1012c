-- Every row of the six silver tables as JSON, with the part of its logical key that follows the race.
SELECT 'race_calendar' AS table_name, season, round, json_array() AS row_key, to_json(t) AS content FROM race_calendar t
UNION ALL SELECT 'race_results', season, round, json_array(driver_id), to_json(t) FROM race_results t
UNION ALL SELECT 'lap_times', season, round, json_array(driver_id, lap), to_json(t) FROM lap_times t
UNION ALL SELECT 'pit_stops', season, round, json_array(driver_id, stop), to_json(t) FROM pit_stops t
UNION ALL SELECT 'tyre_laps', season, round, json_array(session_code, timing_code, lap_number), to_json(t)
    FROM tyre_laps t
UNION ALL SELECT 'weather_readings', season, round, json_array(session_code, weather_time_seconds), to_json(t)
    FROM weather_readings t
