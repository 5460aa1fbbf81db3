WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
), all_time AS (
    SELECT * FROM gold WHERE region_name IN ('Northeast', 'North', 'West')
), this_year AS (
    SELECT * FROM all_time WHERE year(order_date) = 2024
)
SELECT 'overview' AS page, 'all_goods' AS widget, region_name AS region, sum(revenue)::DOUBLE AS revenue
FROM this_year WHERE channel = 'online' GROUP BY ALL
UNION ALL
SELECT 'overview', 'clothing', region_name, sum(revenue)
FROM this_year WHERE channel = 'online' AND category = 'Clothing' GROUP BY ALL
UNION ALL
SELECT 'overview', 'scorecard', region_name, sum(revenue) FROM all_time GROUP BY ALL
UNION ALL
SELECT 'details', 'all_goods', region_name, sum(revenue) FROM this_year GROUP BY ALL
