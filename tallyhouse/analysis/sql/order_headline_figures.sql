SELECT count(*) AS total_orders, count(DISTINCT o_custkey) AS unique_customers,
    sum(price)::DOUBLE AS total_revenue,
    round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DOUBLE AS avg_order_value,
    total_orders / nullif(unique_customers, 0) AS orders_per_customer
FROM (SELECT o_custkey, o_totalprice::DECIMAL(18, 2) AS price FROM orders)
