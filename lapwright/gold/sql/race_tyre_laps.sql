-- The tyre records of race sessions whose driver is known.
SELECT t.*, c.driver_id
FROM tyre_laps t JOIN driver_crosswalk c USING (season, round, timing_code)
WHERE session_code = 'R' AND match_status = 'MATCH_OK'
