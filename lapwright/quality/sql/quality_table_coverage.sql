WITH widths (table_name, column_count) AS (
    VALUES ('race_calendar', 18), ('race_results', 34), ('lap_times', 10), ('pit_stops', 10), ('tyre_laps', 15),
        ('weather_readings', 16)
)
SELECT table_name, count(season) AS row_count, column_count, count(DISTINCT season || '/' || round) AS races,
    min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS season_count,
    coalesce(string_agg(DISTINCT season::VARCHAR, ', ' ORDER BY season::VARCHAR), '') AS seasons
FROM widths LEFT JOIN silver_rows USING (table_name)
GROUP BY ALL
