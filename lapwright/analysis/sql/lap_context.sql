WITH deltas AS (
    SELECT *, [if(abs(100 * (ratio - 1)) <= 1e-9, 0, 100 * (ratio - 1)) FOR ratio IN [
        lap_time_seconds / nullif(race_median, 0),
        lap_time_seconds / nullif(lap_median, 0),
        lap_median / nullif(race_median, 0)]] AS delta
    FROM lap_medians
)
SELECT season, round, driver_id, lap, lap_time_seconds, race_median, lap_median, drivers_on_lap,
    delta[1] AS race_delta_pct, delta[2] AS lap_delta_pct, delta[3] AS context_delta_pct, pit_stop,
    coalesce(delta[3] > 100, false) AS collective_event, NOT pit_stop AND NOT collective_event AS comparable
FROM deltas
