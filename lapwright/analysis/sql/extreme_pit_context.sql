WITH stoppages AS (
    SELECT season, round, list(DISTINCT lap) AS stopped FROM lap_medians
    WHERE lap_median / nullif(race_median, 0) > 2 GROUP BY ALL
)
SELECT season, round, driver_id, stop, lap, duration,
    coalesce(list_contains(stopped, lap), false) AS event_same_lap,
    coalesce(list_contains(stopped, lap + 1), false) AS event_next_lap,
    coalesce(list_contains(stopped, lap - 1), false) AS event_previous_lap,
    if(lap IS NULL, NULL, count(*) OVER same_lap) AS extreme_stops_on_lap,
    if(lap IS NULL, NULL, count(DISTINCT driver_id) OVER same_lap) AS extreme_drivers_on_lap,
    if(lap IS NULL, NULL, median(duration) OVER same_lap) AS median_duration_on_lap
FROM pit_stops LEFT JOIN stoppages USING (season, round)
WHERE duration > 60
WINDOW same_lap AS (PARTITION BY season, round, lap)
