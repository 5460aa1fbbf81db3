WITH RECURSIVE edges AS (
    SELECT * FROM lineage_edges WHERE source_table IS NOT NULL AND target_table IS NOT NULL
), start AS (
    SELECT target_table AS name FROM edges
    GROUP BY target_table
    ORDER BY count(DISTINCT nullif(source_table, target_table)) DESC, target_table
    LIMIT 1
), reached (name, depth) USING KEY (name) AS (
    SELECT name, 0 FROM start
    UNION ALL
    SELECT DISTINCT source_table, depth + 1
    FROM reached
    JOIN edges ON target_table = name
    WHERE source_table NOT IN (SELECT name FROM recurring.reached)
)
SELECT parent.name AS table_name, parent.depth, min(producer) AS consumer
FROM edges
JOIN reached child ON child.name = target_table
JOIN reached parent ON parent.name = source_table
WHERE parent.depth = child.depth + 1
GROUP BY ALL
