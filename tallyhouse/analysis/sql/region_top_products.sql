WITH products AS (
    SELECT product_id, sum(quantity * unit_price::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM order_history
    WHERE region = 'North' AND year(order_date) = 2024
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST)::INT AS place, *
FROM products
QUALIFY place <= 10
