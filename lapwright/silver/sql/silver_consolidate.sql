SELECT table_name, season_count AS seasons, row_count AS source_rows, row_count AS written_rows,
    duplicate_groups AS source_duplicate_groups, duplicate_groups AS written_duplicate_groups
FROM quality_table_coverage JOIN quality_duplicate_keys USING (table_name, row_count)
