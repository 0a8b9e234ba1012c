WITH measures AS (
    SELECT unnest(['air_temp', 'track_temp', 'humidity', 'pressure', 'wind_direction', 'wind_speed']) AS measure
), cells AS (
    FROM weather_readings
    UNPIVOT INCLUDE NULLS (v FOR measure IN (air_temp, track_temp, humidity, pressure, wind_direction, wind_speed))
)
SELECT measure, count(v) AS n, count(season) - count(v) AS null_rows, count(DISTINCT v) AS distinct_values,
    avg(v) AS mean_value, stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.05) AS p05,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.50) AS p50, quantile_cont(v, 0.75) AS p75,
    quantile_cont(v, 0.95) AS p95, max(v) AS max_value
FROM measures LEFT JOIN cells USING (measure)
GROUP BY measure
