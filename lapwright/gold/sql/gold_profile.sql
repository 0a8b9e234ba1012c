SELECT count(*) AS driver_races, count(pace_pct) AS with_pace, count(*) FILTER (reduced_sample) AS reduced_samples,
    min(pace_pct) AS pace_min, median(pace_pct) AS pace_median, max(pace_pct) AS pace_max,
    min(pace_coverage_pct) AS coverage_min, median(pace_coverage_pct) AS coverage_median,
    max(pace_coverage_pct) AS coverage_max,
    coalesce(sum(analysed_laps), 0)::BIGINT AS analysed_total, coalesce(sum(available_laps), 0)::BIGINT AS available_total,
    coalesce(sum(pit_count), 0)::BIGINT AS pit_total, coalesce(sum(stint_count), 0)::BIGINT AS stint_total,
    count(*) FILTER (pace_coverage_pct NOT BETWEEN 0 AND 100 OR analysed_laps > available_laps
        OR least(analysed_laps, available_laps, pit_count, stint_count, compound_count) < 0) AS impossible_rows,
    (SELECT count(*) FROM gold_fact_laps) AS lap_rows,
    (SELECT count(*) FROM gold_fact_pit_stops) AS pit_rows,
    (SELECT count(*) FROM gold_fact_stints) AS stint_rows,
    (SELECT count(*) FROM gold_fact_pit_stops WHERE conventional) AS conventional_stops,
    (SELECT count(*) FROM gold_fact_pit_stops WHERE extreme) AS extreme_stops,
    (SELECT median(duration_seconds) FROM gold_fact_pit_stops) AS stop_median
FROM gold_fact_driver_race
