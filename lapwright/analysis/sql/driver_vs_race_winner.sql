WITH winner AS (
    SELECT race_key, metric, driver_key AS winner_driver_key, driver_value AS winner_value
    FROM entry_metrics
    SEMI JOIN (SELECT DISTINCT ON (race_key) * FROM model_dataset WHERE won ORDER BY grid NULLS LAST, driver_key)
        USING (race_key, driver_key)
), compared AS (
    SELECT *, min(least(driver_value, winner_value)) OVER own AS low, max(greatest(driver_value, winner_value)) OVER own AS high
    FROM entry_metrics JOIN winner USING (race_key, metric)
    WINDOW own AS (PARTITION BY race_key, driver_key, in_profile)
)
SELECT race_key, driver_key, metric, winner_driver_key, driver_value, winner_value,
    if(in_profile, if(high = low, 100, 100 * (high - driver_value) / (high - low)), NULL) AS driver_scaled,
    if(in_profile, if(high = low, 100, 100 * (high - winner_value) / (high - low)), NULL) AS winner_scaled
FROM compared
