SELECT feature, cell AS category, count(*) AS row_count, count(*) FILTER (won) AS wins,
    count(*) FILTER (NOT won) AS non_wins, 100 * avg(won::INT) AS win_pct
FROM feature_values
WHERE is_category
GROUP BY ALL
