SELECT date_trunc('month', order_date)::DATE AS order_month, region, count(*) AS row_count,
    sum(quantity * unit_price::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM order_history
GROUP BY ALL
