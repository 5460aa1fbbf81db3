SELECT order_id, customer_id, order_date, product_id, channel, net_revenue
FROM fact_sales
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) <= 2
