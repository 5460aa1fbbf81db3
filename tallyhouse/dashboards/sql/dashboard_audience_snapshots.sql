WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
), shown AS (
    SELECT 'executive' AS audience, * FROM gold
    UNION ALL
    SELECT 'regional', * FROM gold WHERE region_name = 'Northeast'
)
SELECT audience, 'category_revenue' AS widget, category AS label, sum(revenue)::DOUBLE AS value
FROM shown GROUP BY ALL
UNION ALL
SELECT audience, 'category_orders', category, count(*) FROM shown GROUP BY ALL
UNION ALL
SELECT audience, 'region_revenue', region_name, sum(revenue) FROM shown GROUP BY ALL
UNION ALL
SELECT audience, 'monthly_revenue', strftime(order_date, '%Y-%m'), sum(revenue) FROM shown GROUP BY ALL
