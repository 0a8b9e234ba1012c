SELECT season, round, driver_id, median(pace_delta_pct) AS pace_pct, count(pace_delta_pct) AS analysed_laps,
    count(*) AS available_laps, analysed_laps < 20 AS reduced_sample
FROM paced_laps
GROUP BY season, round, driver_id
