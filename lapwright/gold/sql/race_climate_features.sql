SELECT race_key, avg(COLUMNS('^(air_temp|track_temp|humidity|pressure|wind_speed)$')) AS '\1_mean',
    count(*) FILTER (rainfall) > 0 AS rained
FROM gold_fact_weather
GROUP BY race_key
