SELECT pit_count, count(*) AS driver_races, 100 * count(*) / sum(count(*)) OVER () AS driver_races_pct,
    avg(finish_position) AS mean_position, median(finish_position) AS median_position,
    avg(positions_gained) AS mean_gained, median(positions_gained) AS median_gained, median(pace_pct) AS median_pace_pct
FROM combined_base
WHERE finish_position IS NOT NULL
GROUP BY pit_count
