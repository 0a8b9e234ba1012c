SELECT circuit_id, season, count(*) AS stops, count(*) FILTER (duration > 60) AS extreme_stops,
    avg(duration) AS mean_seconds, median(duration) AS median_seconds, min(duration) AS min_seconds,
    max(duration) AS max_seconds
FROM pit_stops
GROUP BY ALL
