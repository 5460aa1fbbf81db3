WITH cells AS (
    SELECT region_id, region_name,
        unnest((SELECT list(DISTINCT segment) FROM dim_customer WHERE segment IS NOT NULL)) AS segment
    FROM dim_region
)
SELECT region_id, region_name, segment, count(customer_id) AS customer_count
FROM cells
LEFT JOIN dim_customer USING (region_id, segment)
GROUP BY ALL
