WITH model AS (
    SELECT f.*, region_name, territory, product_name, category, brand, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_region r ON r.region_id = f.region_id
)
SELECT quarter(order_date)::INT AS order_quarter,
    CASE WHEN revenue < 100 THEN 'Small' WHEN revenue < 500 THEN 'Medium' ELSE 'Large' END AS size_tier,
    count(*) AS order_count, sum(profit)::DOUBLE AS profit,
    round(((sum(revenue) * 1000)::BIGINT // nullif(count(*), 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM model
WHERE segment = 'Corporate' AND year(order_date) = 2024
GROUP BY ALL
