WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
)
SELECT sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
    count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
    (100 * sum(revenue))::BIGINT / nullif(100 * order_count, 0) AS avg_order_value,
    (100 * sum(profit))::BIGINT / nullif(100 * sum(revenue), 0)::BIGINT AS profit_margin,
    sum(round(100 * discount_pct)) / nullif(100 * count(discount_pct), 0) AS avg_discount,
    count(DISTINCT customer_id) AS unique_customers
FROM sales
