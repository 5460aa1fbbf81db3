WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
)
SELECT segment, channel, count(*) AS order_count, sum(revenue)::DOUBLE AS total_revenue,
    sum(profit)::DOUBLE AS total_profit,
    round(((sum(profit) * 10000000)::BIGINT // nullif(sum(revenue) * 100, 0)::BIGINT) * 0.001, 2)::DOUBLE
        AS profit_margin_pct
FROM sales
JOIN dim_customer USING (customer_id)
GROUP BY ALL
