WITH placed AS (
    SELECT *, o_totalprice::DECIMAL(18, 2) AS price
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
    WHERE year(o_orderdate) >= 1996
)
SELECT ['nation', 'region', 'total'][1 + grouping(r_name) + grouping(n_name)] AS grain,
    r_name AS region, n_name AS nation, sum(price)::DOUBLE AS revenue, count(*) AS order_count,
    round(((sum(price) * 1000)::BIGINT // nullif(count(*), 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM placed
GROUP BY ROLLUP (r_name, n_name)
