WITH silver AS (
    SELECT DISTINCT * EXCLUDE (_ingested_at), o_totalprice::DECIMAL(18, 2) AS price FROM raw_orders
), placed AS (
    SELECT *
    FROM silver
    JOIN raw_customers ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT 'bronze' AS layer, 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL
SELECT 'silver', 'orders', count(*) FROM silver
UNION ALL
SELECT 'gold', 'daily_revenue', count(*)
FROM (SELECT DISTINCT o_orderdate, n_name, r_name, c_mktsegment FROM placed)
