-- The newest version of each document; doc is null unless its body is a JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END AS doc
FROM bronze_documents
QUALIFY row_number() OVER (PARTITION BY dataset, season, round ORDER BY landed_at DESC, doc_id DESC) = 1
