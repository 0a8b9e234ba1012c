-- The race's tyre records on comparable laps, with the lap's deltas and its place in the run.
SELECT t.*, context_delta_pct, lap_delta_pct
FROM (SELECT *, lap_number AS lap,
          lap_number - min(lap_number) OVER (PARTITION BY season, round, driver_id, stint, compound) + 1 AS step
      FROM race_tyre_laps) t
JOIN lap_context USING (season, round, driver_id, lap)
WHERE comparable
