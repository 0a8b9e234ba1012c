-- Every lap with the medians of its race and of its lap number, and whether the driver stopped on it.
SELECT season, round, driver_id, lap, lap_time_seconds, race_median, lap_median, drivers_on_lap,
    EXISTS (FROM pit_stops p
        WHERE p.season = l.season AND p.round = l.round AND p.driver_id = l.driver_id AND p.lap = l.lap) AS pit_stop
FROM lap_times l
JOIN (SELECT season, round, median(lap_time_seconds) AS race_median FROM lap_times GROUP BY ALL) USING (season, round)
JOIN (SELECT season, round, lap, median(lap_time_seconds) AS lap_median, count(DISTINCT driver_id) AS drivers_on_lap
      FROM lap_times GROUP BY ALL) USING (season, round, lap)
