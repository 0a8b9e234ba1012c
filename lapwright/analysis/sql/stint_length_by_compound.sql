WITH runs AS (
    SELECT compound, count(DISTINCT lap_number) AS laps, min(tyre_life) AS first_age, max(tyre_life) AS last_age
    FROM tyre_laps WHERE compound IS NOT NULL
    GROUP BY season, round, session_code, timing_code, stint, compound
)
SELECT compound, count(*) AS stints, avg(laps) AS mean_laps, quantile_cont(laps, 0.25) AS p25_laps,
    median(laps) AS median_laps, quantile_cont(laps, 0.75) AS p75_laps, max(laps) AS longest_laps,
    median(last_age) AS median_last_tyre_life, 100 * count(*) FILTER (first_age = 1) / count(*) AS new_pct,
    100 * count(*) FILTER (first_age > 1) / count(*) AS used_pct
FROM runs
GROUP BY compound
