SELECT driver_race_key, race_key, driver_key, team_key, season, round, full_name, constructor_name, grid, pace_pct,
    analysed_laps, available_laps, pace_coverage_pct, pit_count, pit_median_seconds, stint_count, compound_count,
    mean_stint_laps, air_temp_mean, track_temp_mean, humidity_mean, pressure_mean, wind_speed_mean, first_compound,
    main_compound, rained, won
FROM model_dataset
