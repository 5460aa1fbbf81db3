"""Distributed connected components for graphs that are too large for one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, pmod, xxhash64

from tallyhouse.llm.scratch import stored

EDGES_PER_TASK = 1 << 20


def find_local_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None
) -> np.ndarray:
    """Return the smallest node in each node's component using union-find, resuming from ``roots`` if given."""
    roots = np.arange(n_nodes) if roots is None else roots
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` (``left``, ``right``: BIGINT) to the ``root`` of its connected component.

    Edges are partitioned across tasks, and each task contracts its subgraph to stars. A node that belongs to
    several stars links their centres, and those links form the much smaller graph of the next level. Edges are
    partitioned by their higher-hash endpoint and centres have the lowest hash, so a hub's edges spread over all tasks.
    """
    levels = []
    edges = stored(edges.where(col("left") != col("right")))
    while n_edges := edges.count():
        left_hash = xxhash64("left")
        right_hash = xxhash64("right")
        partition = pmod(
            xxhash64(greatest(left_hash, right_hash), lit(len(levels))),
            math.ceil(n_edges / edges_per_task),
        )
        partitioned = edges.withColumns(
            {"part": partition, "left_rank": left_hash, "right_rank": right_hash}
        )
        stars = stored(
            partitioned.groupBy("part").applyInArrow(
                _contract_to_stars, "node BIGINT, centre BIGINT"
            )
        )
        level_roots = stars.groupBy("node").agg(
            min_by("centre", xxhash64("centre")).alias("root")
        )
        centre_links = stars.join(level_roots, "node").where(
            col("centre") != col("root")
        )
        edges = stored(
            centre_links.select(
                col("centre").alias("left"), col("root").alias("right")
            ).distinct()
        )
        levels.append(level_roots)

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for level_roots in reversed(levels):
        # Most nodes may share one root. They need not be co-located, so Spark can split the skewed partition.
        joined = level_roots.join(roots.toDF("root", "top"), "root", "left")
        roots = stored(joined.select("node", coalesce("top", "root").alias("root")))
    return roots


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    ranks = np.concatenate(
        [edges["left_rank"].to_numpy(), edges["right_rank"].to_numpy()]
    )
    # XXH64 is collision-free on a single BIGINT, so ranks uniquely identify nodes.
    _, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.table(
        {
            "node": nodes,
            "centre": nodes[find_local_roots(len(nodes), *np.split(local_ids, 2))],
        }
    )
