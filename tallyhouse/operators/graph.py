"""Shortest paths in a directed graph, given as a DataFrame with ``source`` and ``target`` columns of any type.

Both searches use iterative joins. Each iteration is checkpointed to truncate lineage, so losing an executor
costs at most one iteration. The searches run until no new results are found, with no depth limit.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.plans.checkpoints import new_scratch_path, checkpoint_to_parquet
from tallyhouse.plans.sizes import get_shuffle_partitions

# Paths through a high-degree node are joined in tiles of this many incoming by this many outgoing paths.
TILE_EDGES = 1000


def find_reachable_nodes(edges: DataFrame, start: Column, label_col: str) -> DataFrame:
    """Return ``node``, ``depth`` and ``label_col`` for every other node reachable from the literal ``start``.

    Uses breadth-first search. Each node takes the minimum label of its incoming edges from the previous level.
    """
    min_label = {label_col: f"min({label_col})"}
    filtered_edges = edges.where("source <> target").where(col("target") != start)
    unique_edges = checkpoint_to_parquet(
        summarize(filtered_edges, ["source", "target"], **min_label)
    )
    levels_dir = new_scratch_path(edges.sparkSession)
    next_edges = unique_edges.where(col("source") == start)
    for depth in count(1):
        nodes = summarize(next_edges, {"node": "target"}, **min_label)
        frontier = checkpoint_to_parquet(
            nodes.selectExpr("node", f"{depth} AS depth", label_col),
            f"{levels_dir}/{depth}",
        )
        visited = edges.sparkSession.read.schema(frontier.schema).parquet(
            levels_dir, recursiveFileLookup=True
        )
        if frontier.isEmpty():
            return visited
        outgoing_edges = semi_join(
            unique_edges, frontier.selectExpr("node AS source"), ["source"]
        )
        next_edges = anti_join(
            outgoing_edges, visited.selectExpr("node AS target"), ["target"]
        )


def join_paths(
    incoming: DataFrame, outgoing: DataFrame, tile_edges: int = TILE_EDGES
) -> DataFrame:
    """Join incoming paths (``source``, ``via``) to outgoing paths (``via``, ``target``).

    A high-degree node produces the product of its incoming and outgoing paths, from an input too small for Spark
    to detect the skew. Both sides are therefore hashed into buckets, and each bucket pair is joined separately.
    """
    endpoints = incoming.selectExpr("via", "true AS arrives").union(
        outgoing.selectExpr("via", "false")
    )
    num_rows, num_cols = (
        f"ceil(count_if({condition}) / {tile_edges})"
        for condition in ("arrives", "NOT arrives")
    )
    hubs = checkpoint_to_parquet(
        summarize(endpoints, ["via"], _rows=num_rows, _columns=num_cols).where(
            "_rows * _columns > 1"
        )
    )
    join_keys = ["via", "_row", "_column"]
    num_partitions = get_shuffle_partitions(hubs)

    def assign_tiles(
        paths: DataFrame, endpoint_col: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = f"pmod(hash({endpoint_col}), coalesce({hash_axis}s, 1)) AS {hash_axis}"
        replicas = (
            f"explode(sequence(0, coalesce({replica_axis}s, 1) - 1)) AS {replica_axis}"
        )
        return (
            paths.join(hubs, "via", "left")
            .selectExpr(*paths.columns, bucket, replicas)
            .repartition(num_partitions, *join_keys)
        )

    joined_df = assign_tiles(incoming, "source", "_row", "_column").join(
        assign_tiles(outgoing, "target", "_column", "_row"), join_keys
    )
    return joined_df.drop("_row", "_column")


def compute_all_pairs_distances(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and shortest path length ``depth`` for every pair of connected nodes.

    Uses path doubling. Once all distances up to ``max_depth`` are known, any longer shortest path of up to twice
    that length is a path of exactly ``max_depth`` edges followed by a known path. Each join therefore doubles the
    depth covered, and a chain of n edges takes log2(n) iterations.
    """
    known_paths = new_paths = checkpoint_to_parquet(
        edges.where("source <> target")
        .select("source", "target")
        .distinct()
        .selectExpr("*", "1 AS depth")
    )
    max_depth = 1
    while not (frontier := new_paths.where(f"depth = {max_depth}")).isEmpty():
        outgoing = known_paths.selectExpr("source AS via", "target", "depth")
        paths = join_paths(
            frontier.selectExpr("source", "target AS via"), outgoing
        ).where("source <> target")
        shortest_paths = summarize(
            paths, ["source", "target"], depth=f"{max_depth} + min(depth)"
        )
        new_paths = checkpoint_to_parquet(
            shortest_paths.join(known_paths, ["source", "target"], "left_anti")
        )
        known_paths = known_paths.union(new_paths)
        max_depth *= 2
    return known_paths
