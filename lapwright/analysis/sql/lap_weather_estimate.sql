WITH lap_ends AS (
    SELECT season, round, driver_id, lap, (sum(coalesce(round(lap_time_seconds * 1000), 0))
        OVER (PARTITION BY season, round, driver_id ORDER BY lap))::BIGINT AS elapsed_millis
    FROM lap_times
), readings AS (
    SELECT *, round(weather_time_seconds * 1000)::BIGINT AS millis FROM weather_readings WHERE session_code = 'R'
)
SELECT DISTINCT ON (l.season, l.round, driver_id, lap)
    l.*, elapsed_millis - millis AS lag_millis, air_temp, track_temp, humidity, rainfall
FROM lap_ends l LEFT JOIN readings w
    ON w.season = l.season AND w.round = l.round AND millis BETWEEN elapsed_millis - 120000 AND elapsed_millis
ORDER BY lag_millis, air_temp, track_temp, humidity, rainfall
