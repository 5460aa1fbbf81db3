WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start,
        sum(net_revenue::DECIMAL(18, 2)) AS amount
    FROM fact_sales
    WHERE order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, amount::DOUBLE AS weekly_revenue,
    lag(amount) OVER (ORDER BY week_start)::DOUBLE AS prior_week_revenue
FROM weeks
