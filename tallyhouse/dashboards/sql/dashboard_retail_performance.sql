WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
)
SELECT 'customer_table' AS widget, customer_id::VARCHAR AS label, customer_name AS series,
    sum(revenue)::DOUBLE AS value
FROM gold GROUP BY ALL
UNION ALL
SELECT 'total_revenue', NULL, NULL, sum(revenue) FROM gold
UNION ALL
SELECT 'total_orders', NULL, NULL, count(*) FROM gold
UNION ALL
SELECT 'region_bar', region_name, NULL, sum(revenue) FROM gold GROUP BY ALL
UNION ALL
SELECT 'channel_pie', channel, NULL, sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER (), 0)
FROM gold GROUP BY channel
UNION ALL
SELECT 'channel_trend', strftime(order_date, '%Y-%m'), channel, sum(revenue) FROM gold GROUP BY ALL
UNION ALL
SELECT 'measure_trend', strftime(order_date, '%Y-%m'), 'revenue', sum(revenue) FROM gold GROUP BY ALL
UNION ALL
SELECT 'measure_trend', strftime(order_date, '%Y-%m'), 'profit', sum(profit) FROM gold GROUP BY ALL
