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
), feeding (owner, field) AS (
    SELECT name, 'account_ref' FROM start
    UNION
    SELECT source_table, source_column
    FROM feeding
    JOIN edges ON target_table = owner AND target_column = field AND source_column IS NOT NULL
)
SELECT source_table, source_column, target_table, target_column, reached.depth + 1 AS depth,
    source_column IS NOT NULL AND field IS NOT NULL AS feeds_column, min(producer) AS producer
FROM edges
JOIN reached ON name = target_table
LEFT JOIN feeding ON target_table = owner AND target_column = field
GROUP BY ALL
