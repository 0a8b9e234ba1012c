SELECT feature, won, count(v) AS n, avg(v) AS mean_value, median(v) AS median_value, stddev_samp(v) AS std_dev,
    min(v) AS min_value, max(v) AS max_value
FROM (SELECT feature, unnest([true, false]) AS won FROM model_features WHERE place <= 15)
LEFT JOIN feature_values USING (feature, won)
GROUP BY ALL
