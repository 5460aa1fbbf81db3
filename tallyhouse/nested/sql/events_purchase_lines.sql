WITH events AS (
    SELECT event_id,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM raw_events
    WHERE event_type = 'purchase'
)
SELECT event_id,
    CASE WHEN json_type(doc, 'product_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'product_id' AS BIGINT) END AS product_id,
    CASE WHEN json_type(doc, 'product_name') = 'VARCHAR' THEN doc ->> 'product_name' END AS product_name,
    CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'amount' AS DOUBLE) END AS amount,
    CASE WHEN json_type(doc, 'currency') = 'VARCHAR' THEN doc ->> 'currency' END AS currency,
    CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'quantity' AS INT) END AS quantity,
    amount * quantity AS total_line_value
FROM events
