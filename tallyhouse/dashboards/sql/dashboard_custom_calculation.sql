WITH regions AS (
    SELECT region_name, territory, sum(net_revenue::DECIMAL(18, 2)) AS revenue, count(*) AS orders
    FROM fact_sales
    JOIN dim_region USING (region_id)
    GROUP BY ALL
)
SELECT territory, avg(revenue::DOUBLE / orders) AS mean_avg_sale,
    sum(revenue)::DOUBLE / sum(orders) AS pooled_avg_sale
FROM regions
GROUP BY territory
