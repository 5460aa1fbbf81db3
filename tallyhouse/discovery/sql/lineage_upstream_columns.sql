WITH RECURSIVE edges AS (
    SELECT DISTINCT [source_table, source_column] AS source, [target_table, target_column] AS target
    FROM lineage_edges
    WHERE source_table || source_column || target_table || target_column IS NOT NULL AND source <> target
), paths (source, target, depth) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.source, e.target, p.depth + 1
    FROM paths p
    JOIN edges e ON e.source = p.target AND e.target <> p.source
    ANTI JOIN recurring.paths known ON known.source = p.source AND known.target = e.target
)
SELECT target[1] AS table_name, target[2] AS column_name, source[1] AS upstream_table,
    source[2] AS upstream_column, depth, NOT EXISTS (FROM edges e WHERE e.target = paths.source) AS is_origin
FROM paths
