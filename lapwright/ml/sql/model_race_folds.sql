SELECT *, ((dense_rank() OVER (ORDER BY race_rows DESC, race_key DESC) - 1) % 5 + 1)::INT AS fold
FROM (SELECT driver_race_key, race_key, count(*) OVER (PARTITION BY race_key) AS race_rows
      FROM model_base WHERE season NOT IN (2024, 2025))
