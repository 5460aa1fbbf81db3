SELECT customer_name, segment, sum(quantity * unit_price::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM order_history
JOIN dim_customer USING (customer_id)
WHERE status = 'completed' AND year(order_date) = 2024
GROUP BY ALL
