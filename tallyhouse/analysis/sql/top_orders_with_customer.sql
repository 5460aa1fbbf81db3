SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey)::INT AS place,
    o_orderkey AS order_id, o_orderdate::DATE AS order_date, o_totalprice AS total_price,
    c_name AS customer_name, c_mktsegment AS market_segment
FROM orders
JOIN customer ON c_custkey = o_custkey
WHERE year(o_orderdate) >= 1995
QUALIFY place <= 10
