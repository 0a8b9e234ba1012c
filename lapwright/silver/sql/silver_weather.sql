SELECT * EXCLUDE (dataset, e),
    try_cast(e ->> 'Time' AS DOUBLE) AS weather_time_seconds,
    round(weather_time_seconds * 1000)::BIGINT AS weather_time_millis,
    try_cast(e ->> 'AirTemp' AS DOUBLE) AS air_temp,
    try_cast(e ->> 'TrackTemp' AS DOUBLE) AS track_temp,
    try_cast(e ->> 'Humidity' AS DOUBLE) AS humidity,
    try_cast(e ->> 'Pressure' AS DOUBLE) AS pressure,
    CASE
        WHEN lower(trim(e ->> 'Rainfall')) IN ('true', '1', 'yes', 'sim') THEN true
        WHEN lower(trim(e ->> 'Rainfall')) IN ('false', '0', 'no', 'não', 'nao') THEN false
    END AS rainfall,
    try_cast(regexp_extract(trim(e ->> 'WindDirection'), '^(\d+)(\.0+)?$', 1) AS INT) AS wind_direction,
    try_cast(e ->> 'WindSpeed' AS DOUBLE) AS wind_speed,
    count(*) OVER (PARTITION BY season, round, session_code, weather_time_seconds) > 1 AS key_repeated
FROM session_entries
WHERE dataset = 'weather'
