-- Each entry's values of every two variables that it has.
SELECT a.circuit_id, a.samples, a.variable AS variable_x, b.variable AS variable_y, a.v AS x, b.v AS y
FROM combined_values a JOIN combined_values b USING (season, round, driver_id)
