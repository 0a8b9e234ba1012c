SELECT season,
    count(*) FILTER (table_name = 'race_calendar') AS calendar_rows,
    count(*) FILTER (table_name = 'race_results') AS result_rows,
    count(*) FILTER (table_name = 'lap_times') AS lap_rows,
    count(*) FILTER (table_name = 'pit_stops') AS pit_rows,
    count(*) FILTER (table_name = 'tyre_laps') AS tyre_rows,
    count(*) FILTER (table_name = 'weather_readings') AS weather_rows,
    count(DISTINCT table_name)::INT AS datasets_present,
    calendar_rows - count(content ->> 'second_practice_date') AS no_second_practice,
    calendar_rows - count(content ->> 'third_practice_date') AS no_third_practice,
    count(content ->> 'fastest_lap') FILTER ((content ->> 'fastest_lap_average_speed') IS NULL) AS fastest_lap_without_speed
FROM silver_rows
GROUP BY season
