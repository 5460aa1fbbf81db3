WITH yearly AS (
    SELECT o_custkey AS customer_id, year(o_orderdate) AS year, count(*) AS orders,
        sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM orders
    WHERE o_custkey IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, a.orders AS orders_1996, a.revenue AS revenue_1996,
    b.orders AS orders_1997, b.revenue AS revenue_1997
FROM (FROM yearly WHERE year = 1996) a
FULL JOIN (FROM yearly WHERE year = 1997) b USING (customer_id)
