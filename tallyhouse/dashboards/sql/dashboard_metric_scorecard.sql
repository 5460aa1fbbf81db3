WITH sales AS (
    SELECT *, net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales
), shown AS (
    SELECT * FROM sales JOIN dim_region USING (region_id) WHERE territory IN ('Seaboard', 'Uplands')
)
SELECT 'margin_by_region' AS widget, region_name AS label,
    (100 * sum(profit))::BIGINT / nullif(100 * sum(revenue), 0)::BIGINT AS value
FROM shown GROUP BY ALL
UNION ALL
SELECT 'customers_by_channel', channel, count(DISTINCT customer_id) FROM shown GROUP BY ALL
UNION ALL
SELECT 'customers', NULL, count(DISTINCT customer_id) FROM shown
