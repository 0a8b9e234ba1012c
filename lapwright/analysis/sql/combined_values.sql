-- The non-null values of the combined base's variables, one per row, with the samples that their entry is in.
UNPIVOT (
    SELECT season, round, driver_id, circuit_id, grid, pace_pct, pit_count, pit_median_seconds, stint_count,
        compound_count, finish_position,
        ['all', if(grid > 0, 'valid_grid', ''), if(pace_pct IS NOT NULL, 'paced', ''),
         if(pace_pct + finish_position IS NOT NULL AND NOT reduced_sample, 'robust', ''),
         if(pace_pct IS NOT NULL AND NOT reduced_sample AND pit_count > 0, 'robust_stopped', '')] AS samples
    FROM combined_base
) ON grid, pace_pct, pit_count, pit_median_seconds, stint_count, compound_count, finish_position
INTO NAME variable VALUE v
