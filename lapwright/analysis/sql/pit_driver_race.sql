WITH stops AS (
    SELECT season, round, driver_id, count(*) AS pit_count,
        count(*) FILTER (duration IS NULL OR duration <= 60) AS conventional_count,
        count(*) FILTER (duration > 60) AS extreme_count,
        if(conventional_count > 0, coalesce(sum(short), 0), NULL) AS pit_total_seconds,
        avg(short) AS pit_mean_seconds, median(short) AS pit_median_seconds, max(short) AS pit_max_seconds
    FROM (SELECT *, if(duration <= 60, duration, NULL) AS short FROM pit_stops)
    GROUP BY season, round, driver_id
)
SELECT stops.*, r.grid, r.finish_position, r.status, r.grid - r.finish_position AS positions_gained,
    pace_pct, analysed_laps, reduced_sample
FROM stops
LEFT JOIN race_results r USING (season, round, driver_id)
LEFT JOIN representative_pace USING (season, round, driver_id)
