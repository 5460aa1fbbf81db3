WITH days AS (
    SELECT order_date AS sale_date, region_name AS region,
        sum(net_revenue::DECIMAL(18, 2)) AS amount
    FROM fact_sales
    JOIN dim_region USING (region_id)
    WHERE order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT *, sum(amount) OVER (PARTITION BY region) AS total, count(*) OVER (PARTITION BY region) AS n
    FROM days
    WHERE sale_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
)
SELECT sale_date, region, amount::DOUBLE AS daily_revenue,
    round(((total * 1000)::BIGINT // n) * 0.001, 2)::DOUBLE AS region_avg,
    round((((amount * n - total) * 1000)::BIGINT // n) * 0.001, 2)::DOUBLE AS vs_average
FROM means
