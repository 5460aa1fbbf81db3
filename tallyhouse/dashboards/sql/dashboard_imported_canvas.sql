WITH takings AS (
    SELECT channel, territory, net_revenue::DECIMAL(18, 2) AS revenue FROM fact_sales JOIN dim_region USING (region_id)
), shown AS (
    SELECT * FROM takings WHERE channel IN ('online', 'kiosk')
)
SELECT 'territory_revenue' AS widget, territory AS label, sum(revenue)::DOUBLE AS value FROM shown GROUP BY ALL
UNION ALL
SELECT 'sales', NULL, count(*) FROM shown
UNION ALL
SELECT DISTINCT 'channels', channel, NULL FROM takings
