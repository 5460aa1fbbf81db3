WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) AS amount,
        load_batch < max(load_batch) OVER () AS is_stored,
        coalesce(order_date >= DATE '2023-02-01', true) AS is_live
    FROM order_history
), sides AS (
    SELECT order_date, region, product_category,
        nullif(count(*) FILTER (is_stored), 0) AS stored_orders,
        (sum(amount) FILTER (is_stored))::DOUBLE AS stored_revenue,
        nullif(count(*) FILTER (is_live), 0) AS live_orders,
        (sum(amount) FILTER (is_live))::DOUBLE AS live_revenue
    FROM history
    GROUP BY ALL
)
SELECT order_date, region, product_category,
    CASE WHEN stored_orders IS NULL THEN 'new' WHEN live_orders IS NULL THEN 'gone' ELSE 'changed' END AS change,
    stored_orders, stored_revenue, live_orders, live_revenue
FROM sides
WHERE stored_orders IS DISTINCT FROM live_orders OR stored_revenue IS DISTINCT FROM live_revenue
