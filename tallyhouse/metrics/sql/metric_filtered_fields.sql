WITH model AS (
    SELECT f.*, region_name, territory, product_name, category, brand, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_region r ON r.region_id = f.region_id
)
SELECT category AS product_category, channel, sum(revenue)::DOUBLE AS total_revenue,
    100 * ((100 * (sum(revenue) - sum(spent)))::BIGINT / nullif(100 * sum(revenue), 0)::BIGINT) AS profit_margin_pct
FROM model
WHERE region_name = 'Northeast' AND order_date >= DATE '2024-07-01'
GROUP BY category, channel
