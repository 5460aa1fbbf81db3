SELECT *, TIMESTAMP '2025-01-02 06:00:00' AS _ingested_at
FROM orders
WHERE o_orderdate >= DATE '1995-01-01'
