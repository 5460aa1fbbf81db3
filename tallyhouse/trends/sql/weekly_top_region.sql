WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, region_name AS region,
        sum(net_revenue::DECIMAL(18, 2)) AS amount
    FROM fact_sales
    JOIN dim_region USING (region_id)
    WHERE order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, region AS top_region, round(amount)::DOUBLE AS revenue
FROM weeks
QUALIFY amount = max(amount) OVER (PARTITION BY week_start)
