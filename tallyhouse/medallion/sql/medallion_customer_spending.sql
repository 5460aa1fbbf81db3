WITH silver AS (
    SELECT DISTINCT * EXCLUDE (_ingested_at), o_totalprice::DECIMAL(18, 2) AS price FROM raw_orders
), placed AS (
    SELECT *
    FROM silver
    JOIN raw_customers ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT c_custkey AS customer_id, c_name AS customer_name, n_name AS nation, r_name AS region,
    c_mktsegment AS market_segment, count(*) AS lifetime_orders, sum(price)::DOUBLE AS lifetime_revenue,
    round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DOUBLE AS avg_order_value,
    min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date
FROM placed
GROUP BY ALL
