WITH lefts (name, key) AS (
    SELECT 'sale_customer', customer_id::VARCHAR FROM fact_sales
    UNION ALL
    SELECT 'sale_product', product_id::VARCHAR FROM fact_sales
    UNION ALL
    SELECT 'sale_region', region_id::VARCHAR FROM fact_sales
    UNION ALL
    SELECT 'order_target', year(order_date) || '/Q' || quarter(order_date) || '/' || region FROM order_history
), rights (name, key) AS (
    SELECT 'sale_customer', customer_id::VARCHAR FROM dim_customer
    UNION ALL
    SELECT 'sale_product', product_id::VARCHAR FROM dim_product
    UNION ALL
    SELECT 'sale_region', region_id::VARCHAR FROM dim_region
    UNION ALL
    SELECT 'order_target', target_year || '/' || target_quarter || '/' || region FROM sales_targets
), repeated AS (
    SELECT name, key FROM rights WHERE key IS NOT NULL GROUP BY name, key HAVING count(*) > 1
)
SELECT link,
    (SELECT count(*) FROM lefts WHERE name = link) AS left_rows,
    (SELECT count(*) FROM lefts WHERE name = link AND key IS NULL) AS null_key_rows,
    (SELECT count(key) FROM lefts ANTI JOIN rights USING (name, key) WHERE name = link) AS orphan_rows,
    (SELECT count(*) FROM repeated WHERE name = link) AS repeated_right_keys,
    link NOT IN (SELECT name FROM repeated) AS many_to_one
FROM unnest(['sale_customer', 'sale_product', 'sale_region', 'order_target']) AS links (link)
