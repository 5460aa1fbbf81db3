SELECT product_category, count(*) AS order_count,
    sum(quantity * unit_price::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM order_history
WHERE trim(channel, ' ') ILIKE 'online'
GROUP BY ALL
