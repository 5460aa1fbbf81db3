WITH events AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM raw_events)
)
SELECT event_id, event_timestamp,
    CASE
        WHEN doc IS NULL THEN 'quarantine'
        WHEN event_type IN ('purchase', 'page_view', 'signup') THEN event_type
        ELSE 'other'
    END AS destination,
    CASE WHEN destination = 'purchase' AND json_type(doc, 'product_name') = 'VARCHAR'
        THEN doc ->> 'product_name' END AS product_name,
    CASE WHEN destination = 'purchase' AND json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'amount' AS DOUBLE) END AS amount,
    CASE WHEN destination = 'page_view' AND json_type(doc, 'page') = 'VARCHAR'
        THEN doc ->> 'page' END AS page,
    CASE WHEN destination = 'page_view' AND json_type(doc, 'duration_seconds') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'duration_seconds' AS INT) END AS duration_seconds,
    CASE WHEN destination = 'signup' AND json_type(doc, 'plan') = 'VARCHAR'
        THEN doc ->> 'plan' END AS plan,
    CASE WHEN destination = 'signup' AND json_type(doc, 'trial_days') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'trial_days' AS INT) END AS trial_days
FROM events
