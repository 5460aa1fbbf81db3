WITH fill (table_name, row_count, column_name, filled) AS (
    SELECT 'fact_sales', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_sales)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'dim_customer', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_customer)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'dim_product', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_product)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'order_history', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM order_history)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'raw_orders', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_orders)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'raw_customers', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_customers)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
), comments (table_name, column_name, comment) AS (
    VALUES ('raw_orders', 'o_custkey', 'Key of the ordering Customer'),
        ('raw_orders', 'o_totalprice', 'Order amount')
)
SELECT table_name, column_name, ordinal_position AS position,
    CASE
        WHEN c.data_type LIKE '%[]' THEN 'array'
        WHEN c.data_type LIKE 'STRUCT%' THEN 'struct'
        WHEN c.data_type = 'VARCHAR' THEN 'string'
        WHEN c.data_type = 'INTEGER' THEN 'int'
        ELSE lower(c.data_type)
    END AS data_type,
    comment, row_count, row_count - filled AS null_count
FROM fill
JOIN information_schema.columns c USING (table_name, column_name)
LEFT JOIN comments USING (table_name, column_name)
WHERE concat_ws(' ', table_name, column_name, comment) ILIKE '%customer%'
