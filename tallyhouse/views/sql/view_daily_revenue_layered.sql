WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) * (100 - discount_pct) * 0.01 AS net FROM order_history
)
SELECT order_date, region, product_category, count(*) AS order_count,
    sum(round(net, 2))::DOUBLE AS daily_revenue,
    round(((sum(round(net, 2)) * 1000)::BIGINT // nullif(count(net), 0)) * 0.001, 2)::DOUBLE
        AS avg_order_value
FROM history
WHERE status = 'completed'
GROUP BY ALL
