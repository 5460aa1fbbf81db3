WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
)
SELECT row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, product_name NULLS LAST)::INT AS place,
    product_name, sum(revenue)::DOUBLE AS total_revenue
FROM gold
WHERE segment = 'Enterprise' AND channel = 'online' AND year(order_date) = 2024 AND month(order_date) >= 10
GROUP BY product_name
QUALIFY place <= 5
