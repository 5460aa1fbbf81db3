WITH viewers AS (
    SELECT DISTINCT unnest(readers) AS viewer FROM dim_region
), modes AS (
    SELECT unnest(['shared', 'individual']) AS mode, viewer FROM viewers WHERE viewer IS NOT NULL
)
SELECT mode, viewer, channel, count(*) AS order_count, sum(net_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM modes
JOIN dim_region ON list_contains(readers, if(mode = 'shared', 'publisher@corp.example', viewer))
JOIN fact_sales USING (region_id)
GROUP BY ALL
