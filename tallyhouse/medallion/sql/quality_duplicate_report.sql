WITH counts AS (
    SELECT 'raw_orders' AS table_name, count(*) AS total_rows, count(DISTINCT o_orderkey) AS distinct_keys
    FROM raw_orders
    UNION ALL
    SELECT 'order_history', count(*), count(DISTINCT order_id) FROM order_history
    UNION ALL
    SELECT 'raw_events', count(*), count(DISTINCT event_id) FROM raw_events
    UNION ALL
    SELECT 'sensor_readings', count(*),
        count(DISTINCT (sensor_id, reading_timestamp))
            FILTER (sensor_id IS NOT NULL AND reading_timestamp IS NOT NULL)
    FROM sensor_readings
)
SELECT *, total_rows - distinct_keys AS duplicate_rows FROM counts
