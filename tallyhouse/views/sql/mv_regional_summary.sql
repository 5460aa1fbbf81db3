WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) * (100 - discount_pct) * 0.01 AS net FROM order_history
), stages AS (
    SELECT 'stale' AS stage, * FROM history WHERE load_batch < (SELECT max(load_batch) FROM history)
    UNION ALL
    SELECT 'refreshed', * FROM history
)
SELECT stage, region, product_category, count(*) AS total_orders,
    count(*) FILTER (status = 'completed') AS completed_orders,
    round(sum(if(status = 'completed', net, 0)), 2)::DOUBLE AS total_revenue
FROM stages
GROUP BY ALL
