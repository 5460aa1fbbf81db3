SELECT DISTINCT ON (order_id) order_id, order_date, region, product_category, channel, unit_price, quantity,
    (quantity * unit_price::DECIMAL(18, 2))::DOUBLE AS line_total
FROM order_history
WHERE order_date >= DATE '2024-03-01'
ORDER BY order_id, order_date, region NULLS LAST, product_category NULLS LAST, channel NULLS LAST,
    unit_price NULLS LAST, quantity NULLS LAST
