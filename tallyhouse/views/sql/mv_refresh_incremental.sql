WITH history AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 2) AS amount FROM order_history
)
SELECT order_date, region, product_category, count(*) AS order_count, sum(amount)::DOUBLE AS total_amount,
    round(((sum(amount) * 1000)::BIGINT // nullif(count(amount), 0)) * 0.001, 2)::DOUBLE AS avg_amount,
    min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount
FROM history
GROUP BY ALL
