WITH events AS (
    SELECT event_id,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM raw_events
    WHERE event_type = 'page_view'
)
SELECT event_id,
    CASE WHEN json_type(doc, 'page') = 'VARCHAR' THEN doc ->> 'page' END AS page,
    CASE WHEN json_type(doc, 'referrer') = 'VARCHAR' THEN doc ->> 'referrer' END AS referrer,
    CASE WHEN regexp_full_match(doc ->> 'duration_seconds', '-?[0-9]+')
        THEN try_cast(doc ->> 'duration_seconds' AS INT) END AS duration_seconds
FROM events
