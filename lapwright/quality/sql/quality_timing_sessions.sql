SELECT table_name, season, content ->> 'session_code' AS session_code, count(DISTINCT round) AS sessions,
    count(*) AS row_count
FROM silver_rows
WHERE table_name IN ('tyre_laps', 'weather_readings')
GROUP BY ALL
