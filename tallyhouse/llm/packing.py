"""Packing of token pieces into training sequences with best-fit vector bin packing (Panigrahy et al. 2011).

A piece consumes three resources in a sequence: its tokens, one document slot, and its attention cost (its length
squared). Pieces are placed longest first. Among the sequences with enough capacity in all three dimensions, a piece
is assigned to the one left with the least remaining capacity, measured by a weighted norm.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.columns import attach, unique_column_name
from tallyhouse.llm.scratch import stored


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight of each dimension's unused capacity in the best-fit score.

    The attention limit defaults to the cost of one full-length piece. A lower limit makes training step times more
    uniform; a piece that exceeds it on its own is placed in its own sequence.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention cost limits, in that order."""
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    pieces_per_task: int = 1 << 14,
) -> DataFrame:
    """Assign each piece from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are hash-partitioned into tasks of about ``pieces_per_task``, so each task gets the same distribution of
    lengths and leaves about one sequence partly filled. Those tasks receive lengths, not token ids. The input is
    materialized once, so drop the token ids first if you do not need them. Ties go to the earliest opened sequence.
    Duplicate rows are all packed, empty input produces empty output, and a length that is null or exceeds the token
    limit raises an error.
    """
    row_id_col = unique_column_name(pieces, "_row")
    indexed_pieces = stored(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    n_tasks = max(math.ceil(indexed_pieces.count() / pieces_per_task), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("draw", "ascending"), ("key", "ascending")]
        )
        sequence_indices, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        sequence_ids = sequence_indices * n_tasks + group["task"][0].as_py()
        return pa.table(
            {"key": group["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    piece_hash = xxhash64(coalesce("doc_id", row_id_col), "piece")
    task_inputs = indexed_pieces.select(
        col(row_id_col).alias("key"),
        "length",
        piece_hash.alias("draw"),
        pmod(piece_hash, n_tasks).alias("task"),
    )
    assignments = task_inputs.groupBy("task").applyInArrow(
        pack_group, "key BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    return attach(indexed_pieces, col(row_id_col), assignments).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence with its concatenated ``ids``, ``length``, and ``pieces`` for the attention mask."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("held")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    ids = aggregate("held", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    layout = transform("held", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "length", layout.alias("pieces")
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's sequence index and offset within that sequence."""
    if not np.all((lengths >= 0) & (lengths <= capacity.tokens)):
        raise ValueError(
            f"every piece needs a length of at most {capacity.tokens} tokens"
        )
    lengths = lengths.astype(np.int64)
    limits = capacity.limits
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), np.minimum(lengths**2, limits[2])]
    )
    scales = np.array(capacity.weights) / limits

    remaining = np.tile(limits[:, None], len(lengths) + 1)
    # Remaining capacity is non-negative, so a piece reduces the weighted L1 norm by the same amount in any sequence.
    norms = scales @ remaining
    sequence_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for piece_index, demand in enumerate(demands):
        fits = (remaining[:, : n_open + 1] >= demand[:, None]).all(axis=0)
        best_index = np.where(fits, norms[: n_open + 1], np.inf).argmin()
        sequence_indices[piece_index], offsets[piece_index] = (
            best_index,
            capacity.tokens - remaining[0, best_index],
        )
        remaining[:, best_index] -= demand
        norms[best_index] = scales @ remaining[:, best_index]
        n_open = max(n_open, best_index + 1)
    return sequence_indices, offsets
