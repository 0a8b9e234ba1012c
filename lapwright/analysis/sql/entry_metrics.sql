-- The non-null metrics on which entries are compared with winners, one per row.
SELECT race_key, driver_key, won, metric, driver_value,
    metric IN ('grid', 'pace_pct', 'pit_median_seconds', 'mean_stint_laps') AS in_profile
FROM (UNPIVOT (FROM model_dataset)
      ON grid, pace_pct, pit_median_seconds, mean_stint_laps, pit_count, stint_count, compound_count
      INTO NAME metric VALUE driver_value)
