SELECT *, count(*) OVER (PARTITION BY season, round, session_code, timing_code, lap_number) > 1 AS key_conflict
FROM (SELECT DISTINCT * FROM tyre_entries WHERE lap_number IS NOT NULL)
