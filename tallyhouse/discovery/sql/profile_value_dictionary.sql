WITH cells (table_name, column_name, value) AS (
    SELECT 'order_history', 'region', region FROM order_history
    UNION ALL
    SELECT 'order_history', 'product_category', product_category FROM order_history
    UNION ALL
    SELECT 'order_history', 'status', status FROM order_history
    UNION ALL
    SELECT 'dim_customer', 'segment', segment FROM dim_customer
    UNION ALL
    SELECT 'dim_product', 'brand', brand FROM dim_product
    UNION ALL
    SELECT 'dim_product', 'product_name', product_name FROM dim_product
), counts AS (
    SELECT *, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value)::INT AS place,
    value, n AS row_count, count(*) OVER (PARTITION BY table_name, column_name) AS distinct_count
FROM counts
QUALIFY place <= 20
