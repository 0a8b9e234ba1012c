-- Every record e of an accepted timing document, with its session.
WITH sessions AS MATERIALIZED (
    SELECT d.dataset, d.season, d.round,
        trim(doc ->> 'grand_prix') AS grand_prix,
        trim(doc ->> 'circuit') AS circuit,
        trim(doc ->> 'session') AS session_code,
        trim(doc ->> 'session_name') AS session_name,
        trim(doc ->> 'event_name') AS event_name,
        trim(doc ->> 'location') AS event_location,
        try_cast(doc ->> 'event_date' AS DATE) AS event_date,
        if(d.dataset = 'tyres', doc -> '$.laps[*]', doc -> '$.weather[*]') AS items
    FROM current_documents d JOIN session_document_gate g ON g.doc_id = d.doc_id
    WHERE accepted
)
SELECT * EXCLUDE (items), unnest(items) AS e FROM sessions
