SELECT * EXCLUDE (doc_id, doc_season, ordinal)
FROM calendar_entries
WHERE season IS NOT NULL AND round IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round ORDER BY race_date NULLS LAST, doc_id, ordinal) = 1
