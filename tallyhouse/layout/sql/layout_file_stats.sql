SELECT load_batch, count(*) AS row_count, min(order_date) AS min_order_date, max(order_date) AS max_order_date,
    min(region) AS min_region, max(region) AS max_region,
    min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM order_history
GROUP BY load_batch
