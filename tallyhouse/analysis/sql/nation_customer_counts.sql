SELECT n_name AS nation, count(*) AS total_rows, count(c_custkey) AS customer_count
FROM nation
LEFT JOIN raw_customers ON c_nationkey = n_nationkey
GROUP BY ALL
