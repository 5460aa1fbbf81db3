WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) * (100 - discount_pct) * 0.01 AS net FROM order_history
)
SELECT order_id, order_date, region, product_category, quantity, unit_price, discount_pct,
    round(net, 2)::DOUBLE AS line_total
FROM history
WHERE status = 'completed'
