WITH placed AS (
    SELECT *, o_totalprice::DECIMAL(18, 2) AS price
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
)
SELECT n_name AS nation, c_mktsegment AS market_segment, count(*) AS total_orders,
    sum(price)::DOUBLE AS total_revenue,
    round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM placed
GROUP BY ALL
