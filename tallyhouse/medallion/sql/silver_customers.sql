SELECT c_custkey AS customer_id, c_name AS customer_name, c_address AS address, n_name AS nation,
    r_name AS region, c_phone AS phone, c_acctbal AS account_balance, c_mktsegment AS market_segment
FROM raw_customers
JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
