WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM fact_sales
)
SELECT d AS date_key, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
    quarter(d)::INT AS quarter, monthname(d) AS month_name, dayname(d) AS day_name,
    weekofyear(d)::INT AS week_of_year
FROM days
