WITH model AS (
    SELECT f.*, region_name, territory, product_name, category, brand, segment,
        net_revenue::DECIMAL(18, 2) AS revenue, cost::DECIMAL(18, 2) AS spent, revenue - spent AS profit
    FROM fact_sales f
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_region r ON r.region_id = f.region_id
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, channel,
        sum(revenue) AS revenue, sum(profit) AS profit
    FROM model
    WHERE year(order_date) = 2024
    GROUP BY ALL
)
SELECT order_month, channel, revenue::DOUBLE AS total_revenue,
    (100 * profit)::BIGINT / nullif(100 * revenue, 0)::BIGINT AS profit_margin,
    strftime(order_month, '%b %Y') AS month_label,
    if(revenue < 0, '-$', '$') || format('{:,.2f}', abs(total_revenue)) AS revenue_label,
    round(((profit * 1000000)::BIGINT // nullif(revenue * 100, 0)::BIGINT) * 0.01, 1) || '%' AS margin_label
FROM months
