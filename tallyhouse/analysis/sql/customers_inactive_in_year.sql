SELECT c_custkey AS customer_id, c_name AS customer_name
FROM customer
WHERE NOT EXISTS (FROM orders WHERE o_custkey = c_custkey AND year(o_orderdate) = 1997)
