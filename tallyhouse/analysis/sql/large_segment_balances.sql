SELECT c_mktsegment AS market_segment, count(*) AS customer_count, sum(balance)::DOUBLE AS total_balance,
    round(((sum(balance) * 1000)::BIGINT // nullif(count(balance), 0)) * 0.001, 2)::DOUBLE AS avg_balance,
    min(c_acctbal) AS min_balance, max(c_acctbal) AS max_balance
FROM (SELECT *, c_acctbal::DECIMAL(18, 2) AS balance FROM customer)
GROUP BY c_mktsegment
HAVING count(*) > 28
