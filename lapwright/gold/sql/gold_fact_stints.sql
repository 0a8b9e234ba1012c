SELECT race_key, driver_key, stint, max(compound) AS compound, count(DISTINCT lap_number) AS observed_laps,
    min(tyre_life) AS first_tyre_life, max(tyre_life) AS last_tyre_life
FROM race_tyre_laps JOIN gold_dim_race USING (season, round) JOIN gold_dim_driver USING (driver_id)
WHERE stint IS NOT NULL
GROUP BY ALL
