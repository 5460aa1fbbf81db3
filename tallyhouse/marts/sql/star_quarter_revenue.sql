WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
)
SELECT region_name, category AS product_category, segment AS customer_segment, count(*) AS order_count,
    round(sum(quantity * unit_price::DECIMAL(18, 2) * (1 - discount_pct::DECIMAL(18, 2))), 2)::DOUBLE
        AS net_revenue
FROM gold
WHERE year(order_date) = 2024 AND quarter(order_date) = 3
GROUP BY ALL
