WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) * (100 - discount_pct) * 0.01 AS net FROM order_history
), summary AS (
    SELECT region, product_category, count(*) AS orders, round(sum(if(status = 'completed', net, 0)), 2) AS revenue
    FROM history
    GROUP BY ALL
)
SELECT 'regional_summary' AS view_name, region, product_category, orders AS total_orders,
    revenue::DOUBLE AS total_revenue, true AS refreshed
FROM summary
UNION ALL
SELECT 'region_totals', region, NULL, sum(orders)::BIGINT, sum(revenue)::DOUBLE, true FROM summary GROUP BY region
UNION ALL
SELECT 'category_sales', NULL, category, count(*), sum(net_revenue::DECIMAL(18, 2))::DOUBLE, false
FROM fact_sales
JOIN dim_product USING (product_id)
GROUP BY category
