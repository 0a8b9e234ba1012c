SELECT unnest(['race_calendar', 'race_results', 'lap_times', 'pit_stops', 'tyre_laps', 'weather_readings']) AS table_name
