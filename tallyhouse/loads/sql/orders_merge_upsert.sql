WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY count(*) OVER (PARTITION BY o_orderkey, _ingested_at) = 1
)
SELECT *,
    CASE
        WHEN _ingested_at < DATE '2024-12-01' THEN 'kept'
        WHEN min(_ingested_at) OVER (PARTITION BY o_orderkey) < DATE '2024-12-01' THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM versions
QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY o_orderkey)
