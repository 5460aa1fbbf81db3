WITH attained AS (
    SELECT t.*, target_revenue::DECIMAL(18, 2) AS target, sum(net_revenue::DECIMAL(18, 2)) AS actual
    FROM (SELECT DISTINCT region, target_year, target_quarter, target_revenue FROM sales_targets) t
    JOIN dim_region r ON r.region_name = t.region
    JOIN fact_sales f ON f.region_id = r.region_id
        AND year(order_date) = target_year
        AND 'Q' || quarter(order_date) = target_quarter
    GROUP BY ALL
)
SELECT region, target_year, target_quarter, target_revenue, actual::DOUBLE AS actual_revenue,
    round(((actual * 10000000)::BIGINT // nullif(target * 100, 0)::BIGINT) * 0.001, 2)::DOUBLE AS pct_of_target,
    CASE WHEN actual >= target THEN 'On Track' ELSE 'Below Target' END AS status
FROM attained
