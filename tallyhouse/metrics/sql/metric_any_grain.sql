WITH model AS (
    SELECT f.*, region_name, territory, product_name, category, brand, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_region r ON r.region_id = f.region_id
)
SELECT
    CASE
        WHEN grouping(region_name) = 0 THEN 'region'
        WHEN grouping(territory) = 0 THEN 'territory'
        WHEN grouping(segment) = 0 THEN 'segment'
        ELSE 'total'
    END AS grain,
    territory, region_name AS region, segment, sum(revenue)::DOUBLE AS total_revenue, count(*) AS order_count,
    (100 * sum(revenue))::BIGINT / nullif(100 * order_count, 0) AS avg_order_value,
    (100 * sum(profit))::BIGINT / nullif(100 * sum(revenue), 0)::BIGINT AS profit_margin,
    sum(round(100 * discount_pct)) / nullif(100 * count(discount_pct), 0) AS avg_discount,
    count(DISTINCT customer_id) AS unique_customers
FROM model
GROUP BY GROUPING SETS ((territory, region_name), (territory), (segment), ())
