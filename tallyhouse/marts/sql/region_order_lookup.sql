SELECT order_id, order_date, customer_name, segment, product_name, category AS product_category, channel,
    quantity, net_revenue, (net_revenue::DECIMAL(18, 2) - cost::DECIMAL(18, 2))::DOUBLE AS profit
FROM fact_sales f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_customer c ON c.customer_id = f.customer_id
JOIN dim_region r ON r.region_id = f.region_id
WHERE region_name = 'West'
