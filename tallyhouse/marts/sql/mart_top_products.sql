WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
)
SELECT product_name, category, subcategory, count(*) AS line_count, sum(revenue)::DOUBLE AS total_revenue,
    sum(profit)::DOUBLE AS total_profit,
    round((((sum(revenue) - sum(spent)) * 1000000)::BIGINT // nullif(sum(revenue) * 100, 0)::BIGINT) * 0.01, 1)::DOUBLE
        AS profit_margin_pct,
    rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS revenue_rank
FROM sales
JOIN dim_product USING (product_id)
GROUP BY product_name, category, subcategory
