WITH silver AS (
    SELECT DISTINCT * EXCLUDE (_ingested_at), o_totalprice::DECIMAL(18, 2) AS price FROM raw_orders
), placed AS (
    SELECT *
    FROM silver
    JOIN raw_customers ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT o_orderdate AS order_date, n_name AS nation, r_name AS region, c_mktsegment AS market_segment,
    count(*) AS order_count, sum(price)::DOUBLE AS total_revenue,
    round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM placed
GROUP BY ALL
