WITH RECURSIVE reached (name, depth) USING KEY (name) AS (
    SELECT 'prod.core.accounts', 0
    UNION ALL
    SELECT DISTINCT target_table, depth + 1
    FROM reached
    JOIN lineage_edges ON source_table = name
    WHERE target_table NOT IN (SELECT name FROM recurring.reached)
)
SELECT child.name AS table_name, child.depth, min(producer) AS producer
FROM lineage_edges
JOIN reached child ON child.name = target_table
JOIN reached parent ON parent.name = source_table
WHERE parent.depth = child.depth - 1
GROUP BY ALL
