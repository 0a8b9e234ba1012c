WITH grouped AS (
    SELECT lap_time_seconds AS t, lap_delta_pct AS d,
        unnest(['pit_stop', 'collective_event', 'comparable', 'season']) AS grouped_by,
        unnest([pit_stop::VARCHAR, collective_event::VARCHAR, comparable::VARCHAR, season::VARCHAR]) AS group_value
    FROM lap_context
)
SELECT grouped_by, group_value, count(*) AS laps, 100 * count(*) / (SELECT count(*) FROM lap_times) AS laps_pct,
    count(t) AS timed_laps, avg(t) AS mean_seconds, median(t) AS median_seconds, min(t) AS min_seconds,
    max(t) AS max_seconds, count(d) AS delta_n, avg(d) AS delta_mean, stddev_samp(d) AS delta_std, min(d) AS delta_min,
    quantile_cont(d, 0.05) AS delta_p05, quantile_cont(d, 0.25) AS delta_p25, quantile_cont(d, 0.50) AS delta_p50,
    quantile_cont(d, 0.75) AS delta_p75, quantile_cont(d, 0.90) AS delta_p90, quantile_cont(d, 0.95) AS delta_p95,
    max(d) AS delta_max
FROM grouped
GROUP BY grouped_by, group_value
