"""Table- and column-level lineage traversal, supporting arbitrary depth and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr, lit, to_json

from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.graph import compute_all_pairs_distances, find_reachable_nodes
from tallyhouse.operators.joins import Lookup, star_join
from tallyhouse.plans.checkpoints import checkpointed, checkpoint_to_parquet
from tallyhouse.session import run_concurrently

TABLE_EDGE_FIELDS = ["source", "target"]
COLUMN_EDGE_FIELDS = ["source_table", "source_column", "target_table", "target_column"]


def find_downstream_tables(edges: DataFrame, table: str) -> DataFrame:
    """Return every table downstream of ``table``, with its depth and the producer that writes it on that path."""
    return _find_reachable_tables(
        edges.selectExpr(
            "source_table AS source", "target_table AS target", "producer"
        ),
        table,
    )


def find_upstream_tables(edges: DataFrame, table: str) -> DataFrame:
    """Return every table upstream of ``table``, with its depth and the consumer that reads it on that path."""
    reversed_edges = edges.selectExpr(
        "target_table AS source", "source_table AS target", "producer"
    )
    return _find_reachable_tables(reversed_edges, table).withColumnRenamed(
        "producer", "consumer"
    )


def _find_reachable_tables(edges: DataFrame, table: str) -> DataFrame:
    return find_reachable_nodes(edges, lit(table), "producer").withColumnRenamed(
        "node", "table_name"
    )


def find_table_with_most_sources(edges: DataFrame) -> str | None:
    """Return the table with the most distinct direct sources, or None if there are no edges.

    Self-references are not counted. Ties are broken by table name.
    """
    table_edges = edges.select("source_table", "target_table").dropna().distinct()
    source_counts = summarize(
        table_edges, ["target_table"], sources="count_if(source_table <> target_table)"
    )
    top_row = source_counts.orderBy(desc("sources"), "target_table").first()
    return top_row and top_row.target_table


def build_table_graph(edges: DataFrame, table: str, column: str) -> DataFrame:
    """Return the distinct mappings upstream of ``table``, with ``depth`` and the alphabetically first ``producer``.

    ``feeds_column`` flags those that reach ``column`` through mappings with non-null source and target columns.
    """
    valid_edges = edges.dropna(subset=["source_table", "target_table"])
    mappings = checkpoint_to_parquet(
        summarize(valid_edges, COLUMN_EDGE_FIELDS, producer="min(producer)")
    )
    source, target = (
        f"to_json(array({side}_table, {side}_column))" for side in TABLE_EDGE_FIELDS
    )
    start_node = to_json(array(lit(table).cast("string"), lit(column)))
    reversed_edges = mappings.dropna(subset=COLUMN_EDGE_FIELDS).selectExpr(
        f"{target} AS source", f"{source} AS target", "producer"
    )
    upstream_tables, upstream_columns = run_concurrently(
        edges.sparkSession,
        lambda: find_upstream_tables(mappings, table),
        lambda: find_reachable_nodes(reversed_edges, start_node, "producer"),
    )
    lookups = [
        Lookup(
            upstream_tables.selectExpr(
                "table_name AS target_table", "depth AS distance"
            ),
            "target_table",
        ),
        Lookup(
            upstream_columns.selectExpr("node AS target", "true AS leads_on"), "target"
        ),
    ]
    joined = star_join(
        mappings.selectExpr("*", f"{target} AS target"),
        lookups,
        COLUMN_EDGE_FIELDS,
        "left",
    )
    is_column_edge = col("source_column").isNotNull() & col("target_column").isNotNull()
    return joined.where(
        col("distance").isNotNull() | (col("target_table") == table)
    ).select(
        *COLUMN_EDGE_FIELDS,
        expr("1 + coalesce(distance, 0) AS depth"),
        (
            is_column_edge
            & (col("leads_on").isNotNull() | (col("target") == start_node))
        ).alias("feeds_column"),
        "producer",
    )


def find_upstream_columns(edges: DataFrame) -> DataFrame:
    """Return every (column, upstream column) pair, with its shortest-path depth and a flag for root sources.

    Columns are assigned integer IDs for the traversal, so that it shuffles two integers instead of four strings.
    """
    mappings = checkpointed(
        edges.select(*COLUMN_EDGE_FIELDS)
        .dropna()
        .where("source_table <> target_table OR source_column <> target_column")
        .distinct()
        .selectExpr(
            *(
                f"to_json(array({side}_table, {side}_column)) AS {side}"
                for side in TABLE_EDGE_FIELDS
            )
        )
    )
    endpoints = mappings.selectExpr(
        "stack(2, source, true, target, false) AS (key, is_source)"
    )
    nodes = checkpoint_to_parquet(
        summarize(endpoints, ["key"], is_origin="every(is_source)").selectExpr(
            "*",
            "from_json(key, 'ARRAY<STRING>') AS name",
            "monotonically_increasing_id() AS id",
        )
    )

    id_lookups = [
        Lookup(nodes.selectExpr(f"key AS {side}", f"id AS {side}_id"), side)
        for side in TABLE_EDGE_FIELDS
    ]
    indexed_edges = star_join(mappings, id_lookups, spread_by=TABLE_EDGE_FIELDS)
    paths = compute_all_pairs_distances(
        indexed_edges.selectExpr("source_id AS source", "target_id AS target")
    )

    targets = nodes.selectExpr(
        "id AS target", "name[0] AS table_name", "name[1] AS column_name"
    )
    sources = nodes.selectExpr(
        "id AS source",
        "name[0] AS upstream_table",
        "name[1] AS upstream_column",
        "is_origin",
    )
    return star_join(
        paths,
        [Lookup(targets, "target"), Lookup(sources, "source")],
        spread_by=TABLE_EDGE_FIELDS,
    ).select(
        "table_name",
        "column_name",
        "upstream_table",
        "upstream_column",
        "depth",
        "is_origin",
    )
