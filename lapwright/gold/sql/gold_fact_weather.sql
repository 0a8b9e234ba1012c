SELECT row_number() OVER (ORDER BY season, weather_time_seconds, event_date, session_code, round, air_temp, track_temp,
        humidity, pressure, wind_speed, rainfall, wind_direction, session_name) AS weather_key,
    race_key, weather_time_seconds, air_temp, track_temp, humidity, pressure, wind_speed, rainfall, wind_direction,
    event_date, session_code, session_name
FROM weather_readings JOIN gold_dim_race USING (season, round)
