"""Corpus storage as blocks of token ids, so tasks can compute n-grams without rereading the text."""

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size
from pyspark.sql.types import StructType

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import FINGERPRINT_BITS, to_fingerprints, mix_hashes
from tallyhouse.llm.blocks import BLOCK_BYTES
from tallyhouse.llm.columns import struct_excluding, text_or_empty
from tallyhouse.llm.scratch import stored
from tallyhouse.llm.texts import (
    TextBuffer,
    WordIndex,
    build_list_array,
    iter_chunk_slices,
)

START, END = 0, 1
WAVE_TOKENS_PER_CORE = 1 << 20

_MARKER_HASHES = np.array([0, 1 << 63], np.uint64)
# Blocks are written to this many equal partitions, chosen to be divisible by most small batch counts.
_BLOCK_GROUPS = 24


def tokenize(documents: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Materialize documents as blocks of token ids for training and scoring. Separate results can be unioned.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended, so a null or empty text
    has one token. Every row is included regardless of its id, and duplicates are preserved.
    """
    rows = documents.select(
        struct_excluding(documents, "text").alias("rest"), text_or_empty().alias("text")
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Block ids only need to be unique, including across corpora. They are stable once materialized.
        block_id = (
            secrets.randbits(56) * _BLOCK_GROUPS + TaskContext.get().partitionId()
        )
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], block_bytes):
                block_id += 1
                yield _build_token_block(block_id, batch[chunk_slice])

    schema = StructType.fromDDL("block BIGINT, slots BIGINT, hashes BINARY, ids BINARY")
    schema.add(rows.select(array("rest").alias("documents")).schema.toNullable()[0])
    return stored(
        rows.mapInArrow(to_blocks, schema).withColumn(
            "share", col("block") % _BLOCK_GROUPS
        ),
        "share",
    )


def compute_ngram_keys(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's token ids and, for each n up to ``order``, the key of the n-gram ending at each position.

    A key holds n - 1 in its high bits and the fingerprint in its low bits. The fingerprint is 0 for start padding,
    which is counted as a context.
    """
    ids = parcels.unpack_numbers(block["ids"], block["slots"].to_numpy())
    ngram_hashes = token_hashes = np.frombuffer(block["hashes"][0].as_py(), np.uint64)[
        ids
    ]
    keys = [to_fingerprints(token_hashes)]
    for context_length in range(1, order):
        ngram_hashes = np.where(
            ids == START,
            np.uint64(0),
            mix_hashes(np.roll(ngram_hashes, 1)) + token_hashes,
        )
        keys.append(context_length << FINGERPRINT_BITS | to_fingerprints(ngram_hashes))
    return ids, keys


def count_tokens(corpus: DataFrame) -> int:
    """Count the tokens in a corpus, including end tokens."""
    return corpus.agg(F.sum(col("slots") - size("documents"))).first()[0] or 0


def split_into_batches(corpus: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the corpus into ``max_batches`` batches, or fewer if they would be too small to keep the cluster busy."""
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        min(count_tokens(corpus) // (n_cores * WAVE_TOKENS_PER_CORE) + 1, max_batches),
        1,
    )
    return [
        corpus.where(col("share") % n_batches == batch_index)
        for batch_index in range(n_batches)
    ]


def get_batch_index(block_id: Column, n_batches: int) -> Column:
    """Return the index of a block's batch among the ``n_batches`` produced by ``split_into_batches``."""
    return block_id % _BLOCK_GROUPS % n_batches


def _build_token_block(block_id: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    """Encode documents as a single block row. Each document is a start marker, its word ids and an end marker."""
    words = WordIndex(TextBuffer(pc.ascii_lower(documents["text"])))
    bounds = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
    ids = np.insert(
        words.ids + len(_MARKER_HASHES), bounds, np.tile([START, END], len(documents))
    )
    columns = {
        "block": [block_id],
        "slots": [len(ids)],
        "hashes": [np.append(_MARKER_HASHES, words.vocabulary_hashes()).tobytes()],
        "ids": parcels.pack_numbers(ids, np.array([len(ids)])),
        "documents": build_list_array(documents["rest"], np.array([len(documents)])),
    }
    return pa.record_batch(columns)
