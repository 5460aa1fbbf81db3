WITH categories AS (
    SELECT customer_id, product_category AS category, count(*) AS uses,
        (row_number() OVER (PARTITION BY customer_id ORDER BY product_category))::INT AS position
    FROM order_history WHERE product_category IS NOT NULL
    GROUP BY customer_id, product_category
), channels AS (
    SELECT customer_id, channel, count(*) AS uses FROM order_history WHERE channel IS NOT NULL GROUP BY ALL
), activity AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM order_history WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, favorite_category, favorite_channel, order_count, first_order_date, last_order_date,
    position, category
FROM activity
LEFT JOIN (
    SELECT customer_id, first(category ORDER BY uses DESC, category) AS favorite_category FROM categories GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, first(channel ORDER BY uses DESC, channel) AS favorite_channel FROM channels GROUP BY ALL
) USING (customer_id)
LEFT JOIN categories USING (customer_id)
