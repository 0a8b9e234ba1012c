WITH expected AS (SELECT season, round, max(laps) AS expected_laps FROM race_results GROUP BY ALL)
SELECT *
FROM (SELECT season, round, unnest(generate_series(1, expected_laps))::INT AS lap, expected_laps FROM expected)
ANTI JOIN lap_times USING (season, round, lap)
