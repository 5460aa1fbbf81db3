WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
)
SELECT category AS product_category, sum(revenue)::DOUBLE AS total_revenue, sum(spent)::DOUBLE AS total_cost,
    round((((sum(revenue) - sum(spent)) * 10000000)::BIGINT
        // nullif(sum(revenue) * 100, 0)::BIGINT) * 0.001, 2)::DOUBLE AS profit_margin_pct
FROM sales
JOIN dim_product USING (product_id)
GROUP BY ALL
