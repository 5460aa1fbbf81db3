WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) AS amount FROM order_history
), margins (product_category, department, margin) AS (
    VALUES ('Kitchenware', 'Living', 32), ('Hardware', 'Living', 27.5), ('Café Supplies', 'Living', 41),
        ('Pet Care', 'Living', 22), ('Toys & Games', 'Leisure', 36), ('Crafts', 'Leisure', 48),
        ('Clothing', 'Leisure', 52.5)
)
SELECT region, department, sum(amount)::DOUBLE AS total_revenue,
    round(sum(amount * margin * 0.01), 2)::DOUBLE AS estimated_profit
FROM history
JOIN margins USING (product_category)
GROUP BY ALL
