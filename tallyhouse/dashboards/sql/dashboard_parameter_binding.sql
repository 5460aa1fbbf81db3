WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
), shown AS (
    SELECT 'All' AS selected_region, * FROM gold
    UNION ALL
    SELECT 'Northeast', * FROM gold WHERE region_name = 'Northeast'
)
SELECT selected_region, category AS product_category, sum(revenue)::DOUBLE AS total_revenue,
    count(*) AS order_count, (100 * sum(profit))::BIGINT / nullif(100 * sum(revenue), 0)::BIGINT AS profit_margin
FROM shown
GROUP BY ALL
