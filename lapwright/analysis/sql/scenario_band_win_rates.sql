SELECT factor, band, count(*) AS row_count, count(*) FILTER (won) AS wins, avg(score) AS mean_score,
    100 * avg(won::INT) AS win_pct
FROM (SELECT *, unnest(['grid', 'pace', 'pit']) AS factor, unnest([grid_band, pace_band, pit_band]) AS band
      FROM scenario_scores)
GROUP BY ALL
