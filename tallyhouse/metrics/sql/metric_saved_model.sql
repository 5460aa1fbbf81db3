WITH sales AS (
    SELECT segment, date_trunc('month', order_date)::DATE AS month, channel, quantity,
        net_revenue::DECIMAL(18, 2) AS revenue
    FROM fact_sales
    JOIN dim_region USING (region_id)
    JOIN dim_product USING (product_id)
    JOIN (SELECT customer_id, segment FROM dim_customer) USING (customer_id)
), answers AS (
    SELECT CASE grouping(segment, month, channel)
            WHEN 7 THEN 'total' WHEN 3 THEN 'segment' WHEN 4 THEN 'monthly' ELSE 'top_months'
        END AS request,
        segment AS customer_segment, month AS order_month, channel, sum(revenue)::DOUBLE AS total_revenue,
        count(*) AS order_count, sum(revenue) / nullif(count(*), 0) AS avg_order_value,
        sum(quantity)::BIGINT AS total_units
    FROM sales
    GROUP BY GROUPING SETS ((), (segment), (month, channel), (month))
)
SELECT * FROM answers
WHERE request <> 'monthly' OR year(order_month) = 2024
QUALIFY request <> 'top_months'
    OR row_number() OVER (PARTITION BY request ORDER BY total_revenue DESC NULLS LAST, order_month NULLS LAST) <= 5
