SELECT status, grouping(status) = 1 AS is_total, count(race_time) AS with_time,
    count(*) - count(race_time) AS without_time, count(*) AS results, count(*) - count(fastest_lap) AS without_fastest_lap
FROM race_results
WHERE status IS NOT NULL
GROUP BY ROLLUP (status)
