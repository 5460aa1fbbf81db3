WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) * (100 - discount_pct) * 0.01 AS net FROM order_history
)
SELECT product_category, count(*) AS order_count, round(sum(net), 2)::DOUBLE AS revenue
FROM history
WHERE status = 'completed'
GROUP BY ALL
