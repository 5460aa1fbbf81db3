WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
)
SELECT region_name, territory, count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders,
    sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
    round(((sum(discount_pct::DECIMAL(18, 2)) * 10000)::BIGINT // nullif(count(discount_pct), 0)) * 0.01, 1)::DOUBLE
        AS avg_discount_pct,
    round(((sum(revenue) * 1000)::BIGINT // nullif(count(DISTINCT customer_id), 0)) * 0.001, 2)::DOUBLE
        AS revenue_per_customer
FROM sales
JOIN dim_region USING (region_id)
GROUP BY ALL
