SELECT tag, count(*) AS use_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT customer_id, unnest(tags) AS tag FROM dim_customer)
GROUP BY tag
