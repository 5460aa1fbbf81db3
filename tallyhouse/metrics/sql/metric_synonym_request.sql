WITH model AS (
    SELECT f.*, region_name, territory, product_name, category, brand, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_region r ON r.region_id = f.region_id
), sales AS (
    SELECT * FROM model WHERE year(order_date) = 2024
), answers (request_no, measure_name, field_name, label, value) AS (
    SELECT 1, 'Total Revenue', 'Product Category', category, sum(revenue)::DOUBLE FROM sales GROUP BY category
    UNION ALL
    SELECT 2, 'Total Revenue', 'Customer Segment', segment, sum(revenue)::DOUBLE
    FROM sales WHERE channel = 'online' GROUP BY segment
    UNION ALL
    SELECT 3, 'Total Quantity', 'Product Name', product_name, sum(quantity)::DOUBLE
    FROM sales GROUP BY product_name
)
SELECT request_no,
    row_number() OVER (PARTITION BY request_no ORDER BY value DESC NULLS LAST, label NULLS LAST)::INT AS place,
    measure_name, field_name, label, value
FROM answers
QUALIFY place <= 5
