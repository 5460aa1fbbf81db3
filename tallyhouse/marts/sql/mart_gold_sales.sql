WITH gold AS (
    SELECT f.*, region_name, territory, product_name, category, subcategory, customer_name, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_region r ON r.region_id = f.region_id
    WHERE order_date IS NOT NULL
)
SELECT order_id, order_date, year(order_date)::INT AS order_year, quarter(order_date)::INT AS order_quarter,
    monthname(order_date) AS order_month_name, region_name AS region, territory, product_name,
    category AS product_category, subcategory AS product_subcategory, customer_name,
    segment AS customer_segment, channel, quantity, unit_price, discount_pct, net_revenue, cost,
    profit::DOUBLE AS profit
FROM gold
