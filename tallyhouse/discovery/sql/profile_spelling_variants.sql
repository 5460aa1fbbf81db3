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
SELECT table_name, column_name, lower(trim(value, ' ')) AS plain_value,
    first(value ORDER BY n DESC, value) AS usual_spelling, count(*) AS spellings,
    sum(n)::BIGINT AS row_count, (sum(n) - max(n))::BIGINT AS rows_spelled_otherwise
FROM counts
GROUP BY table_name, column_name, plain_value
HAVING count(*) > 1
