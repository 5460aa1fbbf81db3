WITH history AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
        load_batch = max(load_batch) OVER () AS is_newest
    FROM order_history
)
SELECT order_month, order_date, region, count(*) AS order_count,
    sum(quantity * unit_price::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    if(order_month IN (SELECT order_month FROM history WHERE is_newest), 2, 1) AS write_no
FROM history
WHERE order_date IS NOT NULL
GROUP BY order_month, order_date, region
