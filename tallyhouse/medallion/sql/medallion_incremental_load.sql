WITH silver AS (
    SELECT * EXCLUDE (_ingested_at),
        min(1 + (_ingested_at >= DATE '2024-12-01')::INT + (_ingested_at >= DATE '2025-01-01')::INT) AS first_load
    FROM raw_orders
    GROUP BY ALL
), orders AS (
    SELECT o_orderdate AS order_date, c_custkey AS customer_id, n_name AS nation, r_name AS region,
        c_mktsegment AS market_segment, o_totalprice::DECIMAL(18, 2) AS price, first_load
    FROM silver
    JOIN raw_customers ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT if(grouping(order_date) = 0, 'daily_revenue', 'customer_spending') AS gold_table, order_date, customer_id,
    nation, region, market_segment, count(*) AS order_count, sum(price)::DOUBLE AS total_revenue,
    round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DOUBLE AS avg_order_value,
    max(first_load) AS last_load
FROM orders
GROUP BY nation, region, market_segment, GROUPING SETS ((order_date), (customer_id))
