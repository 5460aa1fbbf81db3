WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
), regions AS (
    SELECT region_name, territory, count(*) AS orders, sum(profit) AS profit
    FROM sales
    JOIN dim_region USING (region_id)
    GROUP BY ALL
)
SELECT 'total_orders' AS choice, territory, avg(orders) AS value FROM regions GROUP BY ALL
UNION ALL
SELECT 'total_profit', territory, sum(profit)::DOUBLE / nullif(count(profit), 0) FROM regions GROUP BY ALL
