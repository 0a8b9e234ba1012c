-- The comparable laps of the analyses, each with its delta against the others of its number.
SELECT *, 100 * (lap_time_seconds / nullif(median(lap_time_seconds) OVER same_lap, 0) - 1) AS delta
FROM lap_context
WHERE comparable
WINDOW same_lap AS (PARTITION BY season, round, lap)
