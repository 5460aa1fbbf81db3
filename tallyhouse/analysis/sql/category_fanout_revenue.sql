WITH paired AS (
    SELECT region, product_category, quantity * unit_price::DECIMAL(18, 2) AS amount,
        (SELECT count(*) FROM dim_product WHERE category = product_category) AS partners
    FROM order_history
    WHERE channel = 'online' AND order_date >= DATE '2024-06-01'
)
SELECT region, product_category, sum(partners)::BIGINT AS pair_count,
    sum(amount * partners)::DOUBLE AS paired_revenue, count(*) AS order_count,
    sum(amount)::DOUBLE AS true_revenue,
    round(((sum(amount) * 1000)::BIGINT // nullif(count(amount), 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM paired
WHERE partners > 0
GROUP BY ALL
