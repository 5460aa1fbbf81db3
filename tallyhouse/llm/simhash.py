"""Near-duplicate detection with SimHash (Charikar 2002), using a self-join of binary tries for neighbor search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Two fingerprints within Hamming distance
``d`` match on at least one of any ``d + 1`` disjoint bit sets. Each fingerprint is therefore inserted into ``d + 1``
small tries, keyed by its value on each set, and the tries are self-joined in parallel. Oversized tries are split
recursively in the same way.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import is_run_start
from tallyhouse.llm.columns import (
    attach_with_skew_handling,
    document_key,
    text_or_empty,
    unique_column_name,
)
from tallyhouse.llm.components import connected_components, find_local_roots
from tallyhouse.llm.scratch import stored

BITS = 64
_NODE_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 15


def with_simhash(
    documents: DataFrame, *, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add ``simhash``, a BIGINT in which a bit is set if more than half of the text's XXH64 shingle hashes set it.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words joined
    by single spaces, and every occurrence is counted. A text with fewer words forms a single shingle. A text that
    is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("BIGINT")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            (_simhash(text.as_py(), shingle_words, seed) for text in encoded),
            pa.int64(),
        )

    return documents.withColumn("simhash", simhash(text_or_empty()))


def with_components(
    fingerprinted: DataFrame, *, max_distance: int = 2, trie_size: int = 1 << 16
) -> DataFrame:
    """Group documents into connected components, linking ``simhash`` values at most ``max_distance`` bits apart.

    Adds ``component_id``, the smallest ``doc_id`` in the component; ``component_size``, its row count; and
    ``component_root``, one of its fingerprints, which identifies the component even when ids are not unique.
    ``component_id`` is null if all of the component's ids are null. Duplicate rows count as separate members, and
    empty input produces empty output.

    The input is materialized once, so drop unneeded columns first. ``trie_size`` limits the work per task and does
    not affect the result.
    """
    rows = stored(fingerprinted)
    distinct_hashes = stored(
        rows.groupBy("simhash").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        build_hamming_edges(distinct_hashes, max_distance, trie_size)
    )
    members = distinct_hashes.join(
        roots.withColumnRenamed("node", "simhash"), "simhash", "left"
    )
    members = stored(members.withColumn("component_root", coalesce("root", "simhash")))
    components = members.groupBy("component_root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    components_by_root = stored(components.withColumnRenamed("component_root", "key"))
    members = members.select(
        col("simhash").alias("key"), col("first_id").alias("doc_id"), "component_root"
    )
    components_by_simhash = attach_with_skew_handling(
        members, col("component_root"), components_by_root, "component_size"
    ).drop("doc_id")
    return attach_with_skew_handling(
        rows, col("simhash"), stored(components_by_simhash), "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each group of near duplicates, unchanged.

    Texts without words form one group. Among rows with the same id and text, an arbitrary one is kept.
    """
    keyed = documents.select("doc_id", "text", document_key().alias("key"))
    fingerprinted = with_simhash(keyed, shingle_words=shingle_words).drop("text")
    grouped = with_components(fingerprinted, max_distance=max_distance)
    min_key = F.min(struct(col("doc_id").isNull(), "key"))["key"]
    key_col = unique_column_name(documents, "_key")
    retained_keys = stored(
        grouped.groupBy("component_root").agg(min_key.alias(key_col)).select(key_col)
    )
    return (
        documents.withColumn(key_col, document_key())
        .join(retained_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def build_hamming_edges(
    distinct_hashes: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Build edges (``left``, ``right``) between distinct ``simhash`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BITS or trie_size < 2 ** (max_distance + 1):
        raise ValueError(
            "the distance must lie between 0 and 63, and a trie must hold 2 ** (distance + 1) leaves"
        )

    def join_tries(members: pa.Table) -> pa.Table:
        fingerprints = members["simhash"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            members["trie"].to_numpy(), fingerprints, max_distance
        ):
            roots = find_local_roots(len(roots), left, right, roots)
        is_non_root = roots != np.arange(len(roots))
        return pa.table(
            {
                "left": fingerprints[is_non_root],
                "right": fingerprints[roots[is_non_root]],
            }
        )

    # Each trie holds the fingerprints that match on the bits selected by its ``mask``.
    trie_id = xxhash64("mask", col("simhash").bitwiseAND(col("mask")))
    to_split, masks, finalized, n_leaves = (
        distinct_hashes.select("simhash", lit(0).cast("long").alias("mask")),
        [0],
        [],
        0,
    )
    while masks:
        expanded_masks = create_map(
            *chain(
                *(
                    (lit(mask), lit(_expand_mask(mask, max_distance + 1)))
                    for mask in masks
                )
            )
        )
        members = to_split.withColumn(
            "mask", explode(expanded_masks.cast("map<long,array<long>>")[col("mask")])
        )
        members = members.withColumn("trie", trie_id)
        n_leaves += members.count()
        oversized = stored(
            members.groupBy("trie", "mask").count().where(col("count") > trie_size)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        finalized.append(members.join(oversized, ["trie", "mask"], "anti"))
        if masks:
            to_split = stored(
                members.join(oversized, ["trie", "mask"], "semi")
                .select("simhash", "mask")
                .distinct()
            )

    task_inputs = reduce(DataFrame.unionByName, finalized).withColumn(
        "task", pmod("trie", lit(n_leaves // trie_size + 1))
    )
    return (
        task_inputs.drop("mask")
        .groupBy("task")
        .applyInArrow(join_tries, "left BIGINT, right BIGINT")
    )


def find_close_pairs(
    trie_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose fingerprints share a trie and differ in at most ``max_distance`` bits.

    The sorted fingerprints form the trie's leaves, and a node is identified by the index of its first leaf. The
    traversal starts with each root paired with itself and expands each node pair into its child pairs, adding 1 to
    the distance when the children's bits differ. Pairs whose distance exceeds ``max_distance`` are pruned.
    """
    order = np.lexsort((fingerprints.view(np.uint64), trie_ids))
    leaves = fingerprints.view(np.uint64)[order]
    is_node_start = is_run_start(trie_ids[order])
    roots = np.flatnonzero(is_node_start)
    children = np.full((BITS, 2, len(leaves)), -1, np.int32)
    for depth in range(BITS):
        bits = (leaves >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(np.intp)
        parents = np.maximum.accumulate(
            np.where(is_node_start, np.arange(len(leaves)), 0)
        )
        is_node_start |= is_run_start(bits)
        nodes = np.flatnonzero(is_node_start)
        children[depth, bits[nodes], parents[nodes]] = nodes

    stack = [(0, np.stack([roots, roots, np.zeros_like(roots)]))]
    while stack:
        depth, (left, right, distances) = stack.pop()
        if depth == BITS:
            yield order[left[left != right]], order[right[left != right]]
            continue
        candidates = []
        for left_bit, right_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
            left_child = children[depth, left_bit, left]
            right_child = children[depth, right_bit, right]
            child_distances = distances + (left_bit != right_bit)
            is_valid = (
                (left_child >= 0)
                & (right_child >= left_child)
                & (child_distances <= max_distance)
            )
            candidates.append(
                np.stack(
                    [
                        left_child[is_valid],
                        right_child[is_valid],
                        child_distances[is_valid],
                    ]
                )
            )
        pairs = np.hstack(candidates)
        for start in range(0, pairs.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append(
                (depth + 1, pairs[:, start : start + _NODE_PAIR_BATCH_SIZE].copy())
            )


def _expand_mask(mask: int, n_splits: int) -> list[int]:
    """Return ``n_splits`` masks as signed integers, each extending ``mask`` by a disjoint subset of its unset bits."""
    unset_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [
        mask
        | sum(
            -(1 << bit) if bit == BITS - 1 else 1 << bit
            for bit in unset_bits[i::n_splits]
        )
        for i in range(n_splits)
    ]


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
