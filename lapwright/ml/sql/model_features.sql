-- The 18 features in order, with the source that each comes from. The first 15 are the numeric ones.
SELECT *, feature IN ('first_compound', 'main_compound') AS is_category
FROM (VALUES
    (1, 'grid', 'grid'), (2, 'pace_pct', 'pace'), (3, 'analysed_laps', 'pace'), (4, 'available_laps', 'pace'),
    (5, 'pace_coverage_pct', 'pace'), (6, 'pit_count', 'pit_stops'), (7, 'pit_median_seconds', 'pit_stops'),
    (8, 'stint_count', 'tyres'), (9, 'compound_count', 'tyres'), (10, 'mean_stint_laps', 'tyres'),
    (11, 'air_temp_mean', 'weather'), (12, 'track_temp_mean', 'weather'), (13, 'humidity_mean', 'weather'),
    (14, 'pressure_mean', 'weather'), (15, 'wind_speed_mean', 'weather'), (16, 'first_compound', 'tyres'),
    (17, 'main_compound', 'tyres'), (18, 'rained', 'weather')
) AS features (place, feature, feature_group)
