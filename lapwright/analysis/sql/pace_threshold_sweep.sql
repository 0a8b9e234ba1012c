WITH race_laps AS (
    SELECT DISTINCT season, round, lap, context_delta_pct FROM lap_context
), samples AS (
    SELECT count(*) AS n FROM lap_context WHERE comparable GROUP BY season, round, driver_id
), swept AS (
    SELECT 'context_delta' AS sweep, threshold,
        (SELECT count(*) FROM race_laps WHERE round(context_delta_pct, 9) > threshold) AS flagged,
        (SELECT count(*) FROM race_laps) AS total
    FROM unnest([5, 10, 20, 30, 40, 50, 75, 100]) AS limits (threshold)
    UNION ALL
    SELECT 'analysed_laps', threshold, (SELECT count(*) FROM samples WHERE n < threshold), (SELECT count(*) FROM samples)
    FROM unnest([10, 20, 30, 40, 50]) AS limits (threshold)
)
SELECT *, 100 * flagged / nullif(total, 0) AS flagged_pct FROM swept
