WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY count(*) OVER (PARTITION BY o_orderkey, _ingested_at) = 1
), latest AS (
    SELECT * FROM versions QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY o_orderkey)
)
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, o_orderstatus AS order_status,
    count(*) AS order_count, sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    max(o_totalprice) AS max_price
FROM latest
GROUP BY ALL
