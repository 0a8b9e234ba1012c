SELECT 'gold_dim_race' AS table_name, count(*) AS row_count, 18 AS column_count FROM gold_dim_race
UNION ALL SELECT 'gold_dim_driver', count(*), 10 FROM gold_dim_driver
UNION ALL SELECT 'gold_dim_team', count(*), 4 FROM gold_dim_team
UNION ALL SELECT 'gold_fact_driver_race', count(*), 21 FROM gold_fact_driver_race
UNION ALL SELECT 'gold_fact_laps', count(*), 8 FROM gold_fact_laps
UNION ALL SELECT 'gold_fact_pit_stops', count(*), 7 FROM gold_fact_pit_stops
UNION ALL SELECT 'gold_fact_stints', count(*), 7 FROM gold_fact_stints
UNION ALL SELECT 'gold_fact_weather', count(*), 13 FROM gold_fact_weather
