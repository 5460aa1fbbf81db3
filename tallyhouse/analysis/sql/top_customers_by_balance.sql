SELECT row_number() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey)::INT AS place,
    c_custkey AS customer_id, c_name AS customer_name, c_acctbal AS account_balance,
    c_mktsegment AS market_segment
FROM customer
QUALIFY place <= 10
