WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
)
SELECT date_trunc('month', order_date)::DATE AS order_month, region_name AS region,
    category AS product_category, count(*) AS order_count, sum(revenue)::DOUBLE AS total_revenue,
    sum(profit)::DOUBLE AS total_profit,
    round(((sum(revenue) * 1000)::BIGINT // nullif(count(revenue), 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM sales
JOIN dim_product USING (product_id)
JOIN dim_region USING (region_id)
GROUP BY ALL
