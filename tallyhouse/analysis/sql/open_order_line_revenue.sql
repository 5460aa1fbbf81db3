SELECT o_orderstatus AS order_status, o_orderpriority AS order_priority, count(*) AS line_count,
    count(DISTINCT o_orderkey) AS order_count,
    sum(round(l_extendedprice::DECIMAL(18, 2) * (1 - l_discount::DECIMAL(18, 2)), 2))::DOUBLE AS net_revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
WHERE o_orderstatus <> 'F' OR o_orderstatus IS NULL
GROUP BY ALL
