WITH loads AS (
    SELECT load_batch, count(*) AS n,
        count(*) FILTER (order_date >= DATE '2024-10-01') AS recent,
        count(*) FILTER (region = 'North') AS north,
        count(*) FILTER (order_date >= DATE '2024-10-01' AND region = 'North') AS recent_north,
        coalesce(max(order_date) < DATE '2024-10-01', true) AS too_old,
        coalesce(max(region) < 'North' OR min(region) > 'North', true) AS elsewhere
    FROM order_history
    GROUP BY load_batch
)
SELECT unnest(['none', 'recent', 'north', 'recent_north']) AS filter_name, load_batch,
    unnest([false, too_old, elsewhere, too_old OR elsewhere]) AS skippable, n AS row_count,
    unnest([n, recent, north, recent_north]) AS matching_rows
FROM loads
