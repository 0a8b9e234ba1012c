SELECT season, round, session_code, count(*) AS readings, min(weather_time_seconds) AS first_seconds,
    max(weather_time_seconds) AS last_seconds, (last_seconds - first_seconds) / 60 AS covered_minutes,
    avg(air_temp) AS air_temp_mean, min(air_temp) AS air_temp_min, max(air_temp) AS air_temp_max,
    avg(track_temp) AS track_temp_mean, min(track_temp) AS track_temp_min, max(track_temp) AS track_temp_max,
    avg(humidity) AS humidity_mean, min(humidity) AS humidity_min, max(humidity) AS humidity_max,
    avg(pressure) AS pressure_mean, avg(wind_speed) AS wind_speed_mean, max(wind_speed) AS wind_speed_max,
    count(rainfall) AS rain_known, count(*) FILTER (rainfall) AS rain_readings, 100 * avg(rainfall::INT) AS rain_pct
FROM weather_readings
GROUP BY season, round, session_code
