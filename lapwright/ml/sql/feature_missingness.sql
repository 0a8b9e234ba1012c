SELECT feature, count(won) FILTER (cell IS NULL) AS null_rows, 100 * null_rows / nullif(count(won), 0) AS null_pct,
    count(*) FILTER (cell IS NULL AND won) AS null_winners, count(*) FILTER (cell IS NULL AND NOT won) AS null_non_winners,
    100 * avg(won::INT) FILTER (cell IS NULL) AS win_pct_when_null,
    100 * avg(won::INT) FILTER (cell IS NOT NULL) AS win_pct_when_present
FROM model_features LEFT JOIN feature_values USING (feature)
WHERE feature != 'rained'
GROUP BY feature
