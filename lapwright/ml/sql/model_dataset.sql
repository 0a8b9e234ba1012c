SELECT driver_race_key, race_key, driver_key, team_key, season, round, race_name, full_name, constructor_name, grid,
    pace_pct, analysed_laps, available_laps, pace_coverage_pct, reduced_sample, pit_count, pit_median_seconds,
    f.stint_count, f.compound_count, first_compound, main_compound, mean_stint_laps, air_temp_mean, track_temp_mean,
    humidity_mean, pressure_mean, wind_speed_mean, rained, coalesce(finish_position = 1, false) AS won
FROM gold_fact_driver_race f
JOIN gold_dim_race USING (race_key)
JOIN gold_dim_driver USING (driver_key)
LEFT JOIN gold_dim_team USING (team_key)
LEFT JOIN stint_features USING (race_key, driver_key)
LEFT JOIN race_climate_features USING (race_key)
WHERE season BETWEEN 2018 AND 2025
