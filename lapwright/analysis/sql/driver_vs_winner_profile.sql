WITH profile AS (
    SELECT metric, list(round(driver_value, 9)) AS winners, quantile_cont(driver_value, 0.25) AS winner_p25,
        median(driver_value) AS winner_median, quantile_cont(driver_value, 0.75) AS winner_p75
    FROM entry_metrics WHERE won AND in_profile GROUP BY metric
)
SELECT race_key, driver_key, metric, driver_value,
    100 * len([w FOR w IN winners IF w >= round(driver_value, 9)]) / len(winners) AS winners_at_or_above_pct,
    winner_p25, winner_median, winner_p75,
    avg(driver_value) OVER own AS driver_mean, median(driver_value) OVER own AS driver_median
FROM entry_metrics JOIN profile USING (metric)
WINDOW own AS (PARTITION BY driver_key, metric)
