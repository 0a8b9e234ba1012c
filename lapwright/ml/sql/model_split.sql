SELECT if(season IN (2024, 2025), 'test', 'development') AS split, race_key, season, round, count(*) AS row_count,
    count(*) FILTER (won) AS wins, (sum(row_count) OVER own)::BIGINT AS split_rows, count(*) OVER own AS split_races,
    (sum(wins) OVER own)::BIGINT AS split_wins
FROM model_base
GROUP BY race_key, season, round
WINDOW own AS (PARTITION BY season IN (2024, 2025))
