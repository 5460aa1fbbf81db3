WITH profile (column_name, row_count, filled, distinct_count, min_value, max_value) AS (
    SELECT 'order_id', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT order_id AS v FROM fact_sales)
    UNION ALL
    SELECT 'order_date', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT order_date AS v FROM fact_sales)
    UNION ALL
    SELECT 'product_id', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT product_id AS v FROM fact_sales)
    UNION ALL
    SELECT 'customer_id', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT customer_id AS v FROM fact_sales)
    UNION ALL
    SELECT 'region_id', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT region_id AS v FROM fact_sales)
    UNION ALL
    SELECT 'channel', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT channel AS v FROM fact_sales)
    UNION ALL
    SELECT 'quantity', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT quantity AS v FROM fact_sales)
    UNION ALL
    SELECT 'unit_price', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT unit_price::DECIMAL(18, 2) AS v FROM fact_sales)
    UNION ALL
    SELECT 'discount_pct', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT discount_pct::DECIMAL(18, 2) AS v FROM fact_sales)
    UNION ALL
    SELECT 'net_revenue', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT net_revenue::DECIMAL(18, 2) AS v FROM fact_sales)
    UNION ALL
    SELECT 'cost', count(*), count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR
    FROM (SELECT cost::DECIMAL(18, 2) AS v FROM fact_sales)
)
SELECT column_name, row_count, row_count - filled AS null_count, distinct_count, min_value, max_value
FROM profile
