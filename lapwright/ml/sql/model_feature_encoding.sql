WITH cells AS (
    SELECT *, if(season IN (2024, 2025), 'test', 'development') AS split FROM feature_values
), imputed AS (
    SELECT *, coalesce(v, median(if(split = 'development', v, NULL)) OVER (PARTITION BY feature)) AS x
    FROM cells WHERE NOT is_category
), scales AS (
    SELECT feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM imputed WHERE split = 'development' AND x IS NOT NULL GROUP BY feature
), categories AS (
    SELECT feature, cell AS category, first(cell) OVER (PARTITION BY feature ORDER BY count(*) DESC, cell) AS usual
    FROM cells WHERE is_category AND split = 'development' AND cell IS NOT NULL GROUP BY feature, cell
)
SELECT driver_race_key, feature, split, (x - centre) / spread AS encoded_value FROM imputed JOIN scales USING (feature)
UNION ALL
SELECT driver_race_key, feature || '=' || category, split, (coalesce(cell, usual) = category)::DOUBLE
FROM cells JOIN categories USING (feature)
