-- One row per model row and feature: its value as text, and as the number v unless it is a category.
WITH cells AS (
    SELECT driver_race_key, season, won, unnest(json_keys(to_json(b))) AS feature, unnest(to_json(b) ->> '$.*') AS cell
    FROM model_base b
)
SELECT *, CASE WHEN feature = 'rained' THEN (cell = 'true')::DOUBLE WHEN NOT is_category THEN try_cast(cell AS DOUBLE) END AS v
FROM cells JOIN model_features USING (feature)
