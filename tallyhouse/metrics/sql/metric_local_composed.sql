WITH model AS (
    SELECT f.*, region_name, territory, product_name, category, brand, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_region r ON r.region_id = f.region_id
)
SELECT brand, sum(profit)::DOUBLE AS total_profit, count(*) AS order_count,
    count(DISTINCT customer_id) AS unique_customers,
    total_profit / nullif(unique_customers, 0) AS profit_per_customer,
    order_count / nullif(unique_customers, 0) AS orders_per_customer,
    profit_per_customer / orders_per_customer AS profit_per_order
FROM model
GROUP BY brand
