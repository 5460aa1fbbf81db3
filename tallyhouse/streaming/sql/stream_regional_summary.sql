WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) * (100 - discount_pct) * 0.01 AS net FROM order_history
)
SELECT region, product_category, count(*) AS total_orders,
    count(*) FILTER (status = 'completed') AS completed_orders,
    round(sum(if(status = 'completed', net, 0)), 2)::DOUBLE AS total_revenue
FROM history
GROUP BY ALL
