SELECT compound, step::BIGINT AS stint_lap, count(*) AS laps, count(DISTINCT driver_id) AS drivers,
    count(DISTINCT season) AS seasons, avg(lap_delta_pct) AS mean_delta_pct,
    quantile_cont(lap_delta_pct, 0.25) AS p25_delta_pct, median(lap_delta_pct) AS median_delta_pct,
    quantile_cont(lap_delta_pct, 0.75) AS p75_delta_pct
FROM paced_tyre_laps
WHERE compound IS NOT NULL AND stint IS NOT NULL AND lap_delta_pct IS NOT NULL
GROUP BY ALL
