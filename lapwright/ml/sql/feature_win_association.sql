WITH ranked AS (
    SELECT feature, v, won::INT AS y, rank() OVER by_v + count(*) OVER by_v AS v_rank
    FROM feature_values WHERE v IS NOT NULL
    WINDOW by_v AS (PARTITION BY feature ORDER BY round(v, 9))
)
SELECT feature, count(v) AS n, if(n >= 3, nullif(corr(v, y), 'nan'), NULL) AS pearson,
    if(n >= 3, nullif(corr(v_rank, y), 'nan'), NULL) AS spearman, abs(spearman) AS abs_spearman
FROM model_features LEFT JOIN ranked USING (feature)
WHERE place <= 15
GROUP BY feature
