WITH typed AS (
    SELECT customer_id, trim(join_date, ' ') AS text FROM dim_customer
), parsed AS (
    SELECT customer_id,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
        END::DATE AS d
    FROM typed
)
SELECT customer_id, CASE WHEN year(d) > 0 THEN d END AS joined_on, year(joined_on)::INT AS join_year,
    coalesce(strftime(joined_on, '%Y-%m'), 'unknown') AS join_month,
    (DATE '2024-12-31' - joined_on)::INT AS days_to_year_end, joined_on + 30 AS thirty_days_later
FROM parsed
