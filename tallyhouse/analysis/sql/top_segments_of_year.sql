SELECT c_mktsegment AS market_segment, count(*) AS order_count,
    sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS revenue_rank
FROM orders
JOIN customer ON c_custkey = o_custkey
WHERE year(o_orderdate) = 1997
GROUP BY c_mktsegment
ORDER BY revenue_rank, market_segment NULLS LAST
LIMIT 3
