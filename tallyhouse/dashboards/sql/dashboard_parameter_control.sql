WITH gold AS (
    SELECT channel, category, region_name, net_revenue::DECIMAL(18, 2) AS revenue
    FROM fact_sales
    JOIN dim_region USING (region_id)
    JOIN dim_product USING (product_id)
    JOIN (SELECT customer_id FROM dim_customer) USING (customer_id)
    WHERE order_date IS NOT NULL
), shown AS (
    SELECT 'default' AS state, 'channel_bar' AS widget, channel AS label, revenue FROM gold
    UNION ALL
    SELECT 'selected', 'channel_bar', channel, revenue FROM gold WHERE category = 'Toys & Games'
    UNION ALL
    SELECT 'default', 'region_pie', region_name, revenue FROM gold
    UNION ALL
    SELECT 'selected', 'region_pie', region_name, revenue FROM gold WHERE region_name IN ('Northeast', 'West')
)
SELECT state, widget, label, count(*) AS order_count, sum(revenue)::DOUBLE AS total_revenue,
    round(((sum(revenue) * 1000)::BIGINT // nullif(count(revenue), 0)) * 0.001, 2)::DOUBLE AS avg_order_value,
    if(widget = 'region_pie', sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY state, widget), 0), NULL)
        AS share
FROM shown
GROUP BY state, widget, label
UNION ALL
SELECT unnest(['default', 'selected']), 'category_choices', category, NULL, NULL, NULL, NULL
FROM (SELECT 'All' AS category UNION SELECT category FROM dim_product WHERE category IS NOT NULL)
