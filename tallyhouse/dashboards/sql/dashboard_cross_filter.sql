WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
), clicked AS (
    SELECT 'region' AS click, region_name = 'Northeast' AS is_marked, * FROM gold
    UNION ALL
    SELECT 'channel', channel IS NULL, * FROM gold
)
SELECT click, 'by_region' AS widget, region_name AS label, sum(revenue)::DOUBLE AS revenue
FROM clicked WHERE is_marked OR click = 'region' GROUP BY ALL
UNION ALL
SELECT click, 'by_category', category, sum(revenue) FROM clicked WHERE is_marked GROUP BY ALL
UNION ALL
SELECT click, 'by_channel', channel, sum(revenue) FROM clicked WHERE is_marked OR click = 'channel' GROUP BY ALL
UNION ALL
SELECT click, 'by_month', strftime(order_date, '%Y-%m'), sum(revenue) FROM clicked GROUP BY ALL
