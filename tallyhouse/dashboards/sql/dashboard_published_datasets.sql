WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
)
SELECT 'category_breakdown' AS dataset, category AS label, sum(revenue)::DOUBLE AS total_revenue,
    count(*) AS order_count,
    round((((sum(revenue) - sum(spent)) * 1000000)::BIGINT // nullif(sum(revenue) * 100, 0)::BIGINT) * 0.01, 1)::DOUBLE
        AS margin_pct
FROM gold GROUP BY ALL
UNION ALL
SELECT 'revenue_by_region', region_name, sum(revenue), count(*), NULL FROM gold GROUP BY ALL
UNION ALL
SELECT 'monthly_trend', strftime(order_date, '%Y-%m'), sum(revenue), count(*), NULL FROM gold GROUP BY ALL
