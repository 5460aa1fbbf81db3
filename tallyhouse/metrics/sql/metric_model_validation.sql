WITH lefts (name, key) AS (
    SELECT 'customer', customer_id::VARCHAR FROM fact_sales
    UNION ALL
    SELECT 'product', product_id::VARCHAR FROM fact_sales
    UNION ALL
    SELECT 'area', region_id::VARCHAR FROM fact_sales
), rights (name, key) AS (
    SELECT 'customer', customer_id::VARCHAR FROM dim_customer
    UNION ALL
    SELECT 'product', product_id::VARCHAR FROM dim_product
    UNION ALL
    SELECT 'area', region_id::VARCHAR FROM dim_region
), repeated AS (
    SELECT name, key FROM rights WHERE key IS NOT NULL GROUP BY name, key HAVING count(*) > 1
)
SELECT link,
    (SELECT count(*) FROM lefts WHERE name = link) AS left_rows,
    (SELECT count(*) FROM lefts WHERE name = link AND key IS NULL) AS null_key_rows,
    (SELECT count(key) FROM lefts ANTI JOIN rights USING (name, key) WHERE name = link) AS orphan_rows,
    (SELECT count(*) FROM repeated WHERE name = link) AS repeated_right_keys,
    link NOT IN (SELECT name FROM repeated) AS many_to_one
FROM unnest(['customer', 'product', 'area']) AS links (link)
