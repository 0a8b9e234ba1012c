WITH counted (check_name, violations) AS (
    SELECT 'dim_race_unique', count(*) - count(DISTINCT race_key) FROM gold_dim_race
    UNION ALL SELECT 'dim_driver_unique', count(*) - count(DISTINCT driver_key) FROM gold_dim_driver
    UNION ALL SELECT 'dim_team_unique', count(*) - count(DISTINCT team_key) FROM gold_dim_team
    UNION ALL SELECT 'weather_key_unique', count(*) - count(DISTINCT weather_key) FROM gold_fact_weather
    UNION ALL SELECT 'driver_race_grain', count(*) - count(DISTINCT (race_key, driver_key)) FROM gold_fact_driver_race
    UNION ALL SELECT 'laps_grain', count(*) - count(DISTINCT (race_key, driver_key, lap)) FROM gold_fact_laps
    UNION ALL SELECT 'pit_grain', count(*) - count(DISTINCT (race_key, driver_key, stop)) FROM gold_fact_pit_stops
    UNION ALL SELECT 'stint_grain', count(*) - count(DISTINCT (race_key, driver_key, stint)) FROM gold_fact_stints
    UNION ALL SELECT 'driver_race_fk_race', count(*) FROM gold_fact_driver_race ANTI JOIN gold_dim_race USING (race_key)
    UNION ALL SELECT 'driver_race_fk_driver', count(*)
        FROM gold_fact_driver_race ANTI JOIN gold_dim_driver USING (driver_key)
    UNION ALL SELECT 'laps_fk_race', count(*) FROM gold_fact_laps ANTI JOIN gold_dim_race USING (race_key)
    UNION ALL SELECT 'laps_fk_driver', count(*) FROM gold_fact_laps ANTI JOIN gold_dim_driver USING (driver_key)
    UNION ALL SELECT 'pit_classification', count(*) FROM gold_fact_pit_stops WHERE duration_seconds <= 60 AND extreme
    UNION ALL SELECT 'pit_classification_extreme', count(*)
        FROM gold_fact_pit_stops WHERE duration_seconds > 60 AND NOT extreme
    UNION ALL SELECT 'pace_bounds', count(*) FROM gold_fact_driver_race WHERE pace_coverage_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'pace_count', count(*) FROM gold_fact_driver_race WHERE analysed_laps > available_laps
    UNION ALL SELECT 'stint_consistency', count(*) FROM (
        SELECT 1 FROM race_tyre_laps WHERE stint IS NOT NULL
        GROUP BY season, round, driver_id, stint HAVING min(compound) < max(compound))
)
SELECT *, violations = 0 AS passed FROM counted
