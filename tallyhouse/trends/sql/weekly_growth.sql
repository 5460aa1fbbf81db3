WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, region_name AS region,
        sum(net_revenue::DECIMAL(18, 2)) AS amount
    FROM fact_sales
    JOIN dim_region USING (region_id)
    WHERE order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(amount) OVER (PARTITION BY region ORDER BY week_start) AS earlier FROM weeks
)
SELECT week_start, region, round(amount)::DOUBLE AS weekly_revenue, round(earlier)::DOUBLE AS prior_week,
    round((((amount - earlier) * 1000000)::BIGINT // nullif(earlier * 100, 0)::BIGINT) * 0.01, 1)::DOUBLE
        AS wow_growth_pct,
    CASE
        WHEN wow_growth_pct < -10 THEN 'Significant Decline'
        WHEN wow_growth_pct < 0 THEN 'Slight Decline'
        WHEN wow_growth_pct < 10 THEN 'Stable'
        ELSE 'Strong Growth'
    END AS performance
FROM pairs
WHERE earlier <> 0
