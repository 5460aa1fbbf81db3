WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
)
SELECT order_id, order_date, customer_name, product_name, category AS product_category, channel, quantity,
    net_revenue
FROM gold
WHERE region_name = 'Northeast' AND order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
