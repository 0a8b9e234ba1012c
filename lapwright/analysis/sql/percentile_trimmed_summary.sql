WITH measured AS (
    SELECT 'lap_time' AS measure, season, lap_time_seconds AS v FROM lap_times
    UNION ALL SELECT 'pit_duration', season, duration FROM pit_stops
    UNION ALL SELECT 'pace_delta', season, delta FROM comparable_laps
), limits AS (
    SELECT measure, if(measure = 'pace_delta', quantile_cont(v, 0.01), NULL) AS lower_limit,
        quantile_cont(v, 0.99) AS upper_limit
    FROM measured GROUP BY measure
), judged AS (
    SELECT *, round(v, 9) BETWEEN round(coalesce(lower_limit, v), 9) AND round(upper_limit, 9) AS inside
    FROM measured JOIN limits USING (measure) WHERE v IS NOT NULL
)
SELECT measure, season, lower_limit, upper_limit, count(*) FILTER (inside) AS kept,
    count(*) FILTER (NOT inside) AS trimmed, min(v) FILTER (inside) AS kept_min,
    median(v) FILTER (inside) AS kept_median, max(v) FILTER (inside) AS kept_max
FROM judged
GROUP BY ALL
