WITH days AS (
    SELECT order_date AS sale_date, region_name AS region,
        sum(net_revenue::DECIMAL(18, 2)) AS amount
    FROM fact_sales
    JOIN dim_region USING (region_id)
    WHERE order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT sale_date, region, amount::DOUBLE AS daily_revenue,
    round(((sum(amount) OVER recent * 1000)::BIGINT // count(*) OVER recent) * 0.001, 2)::DOUBLE
        AS rolling_7day_avg,
    sum(amount) OVER (PARTITION BY region ORDER BY sale_date)::DOUBLE AS cumulative_revenue
FROM days
WINDOW recent AS (PARTITION BY region ORDER BY sale_date ROWS 6 PRECEDING)
