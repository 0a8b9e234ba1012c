SELECT DISTINCT ON (season, round) rank() OVER (ORDER BY season, round) AS race_key,
    season, round, race_name, race_date, race_time, race_url, circuit_id, circuit_name, circuit_url, circuit_lat,
    circuit_long, circuit_locality, circuit_country, first_practice_date, second_practice_date, third_practice_date,
    qualifying_date
FROM race_calendar
ORDER BY race_date, race_name, race_time, race_url, circuit_id, circuit_name, circuit_url, circuit_lat, circuit_long,
    circuit_locality, circuit_country, first_practice_date, second_practice_date, third_practice_date, qualifying_date
