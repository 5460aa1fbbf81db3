"""Exact substring deduplication across a corpus, using suffix arrays (Lee et al. 2022).

Identical byte windows are adjacent in a suffix array. To shard the array, each suffix is partitioned by the anchor
(minimizer) of its leading window: the minimum hash of the short byte n-grams in that window. Identical windows have
the same anchor, and consecutive suffixes usually do too, so they are shuffled together as one segment of text.

1. Count anchors across the corpus. A segment with a unique anchor has no duplicates and is not shuffled.
2. Shuffle the other segments to their anchor's shard, which sorts their suffixes by bucket (see ``suffix_sort``).
3. Send the spans of identical adjacent entries back to their source documents.

An anchor inside boilerplate can be a hot key, too frequent for one shard. Its segments are then sorted within each
block, and each distinct window is compared across blocks by its 128-bit digest, which is evenly distributed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    sliding_8byte_windows,
    to_fingerprints,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_runs,
    mix_hashes,
    hash_windows,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tallyhouse.llm.suffix_sort import find_repeated_windows
from tallyhouse.llm.texts import (
    SPANS_TYPE,
    TextBuffer,
    build_binary_array,
    build_list_array,
    merge_spans_by_text,
)

_WINDOW_BATCH_SIZE = 1 << 15
_DIGEST_DTYPE = "S16"
_SHARD_MESSAGE_SCHEMA = (
    parcels.schema("start", "strings", "bytes") + ", digested BOOLEAN"
)


class Segments:
    """A block's ``length``-byte windows, grouped into consecutive runs that share the same anchor occurrence.

    ``starts`` holds the offset of each run's first window, and ``sizes`` its window count. The anchor is at a
    different offset in each window of a run, so no two windows in a run are identical.
    """

    def __init__(self, block: pa.Table, length: int):
        self.block = block["block"][0].as_py()
        self.texts = texts = TextBuffer(_sort_by_text(block)["text"])
        change_offsets, anchors = _find_anchor_changes(texts.data, length)
        is_long_enough = texts.lengths >= length
        text_bounds = [
            texts.offsets[:-1][is_long_enough],
            texts.offsets[1:][is_long_enough] - length + 1,
        ]
        boundaries = np.sort(np.concatenate([change_offsets, *text_bounds]))
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        is_valid = (sizes > 0) & (
            starts + length <= texts.offsets[texts.owners(starts) + 1]
        )
        self.starts = starts[is_valid]
        self.sizes = sizes[is_valid]
        self.anchors = to_fingerprints(
            mix_hashes(
                anchors[np.searchsorted(change_offsets, self.starts, "right") - 1]
            )
        )


def remove_repeated_bytes(
    documents: DataFrame, *, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Windows never cross
    document boundaries and are matched against the original input. Adds ``n_bytes``, the size before removal;
    ``removed_spans``, the maximal half-open byte ranges; and ``kept_bytes``, the exact remaining bytes. ``text`` is
    replaced with the remaining bytes, excluding any partially removed character.

    A null text stays null and, like an empty text, has zero bytes. Ids are ignored and may be null, and repeated
    rows count as duplicates of each other. A task holds at most a few times ``block_bytes`` of text, or one longer
    document. ``block_bytes`` does not affect the result.
    """
    if length < 2:
        raise ValueError("a string needs at least two bytes")
    blocks = DocumentBlocks(documents, block_bytes)
    n_shards = blocks.count
    key_range = blocks.key_range
    skew_threshold = max(block_bytes // (4 * length), 2)

    def emit_anchor_counts(block: pa.Table) -> pa.Table:
        segments = Segments(block, length)
        anchors, counts = np.unique(segments.anchors, return_counts=True)
        return parcels.scatter(segments.block, anchors, key_range, count=counts)

    def sum_anchor_counts(messages: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            parcels.unpack_keys(messages, key_range), return_inverse=True
        )
        totals = np.bincount(inverse, parcels.unpack_column(messages, "count")).astype(
            np.int64
        )
        return parcels.build_responses(messages, count=totals[inverse])

    def route_segments(block: pa.Table, responses: pa.Table) -> pa.Table:
        segments = Segments(block, length)
        _, inverse = np.unique(segments.anchors, return_inverse=True)
        counts = parcels.unpack_column(responses.sort_by("sender"), "count")[inverse]
        return _build_shard_messages(
            segments,
            (counts > 1) & (counts <= skew_threshold),
            counts > skew_threshold,
            length,
            n_shards,
        )

    def find_duplicate_spans(messages: pa.Table) -> pa.Table:
        segments = messages.filter(~pc.field("digested"))
        digests = messages.filter(pc.field("digested"))
        spans = np.hstack(
            [
                _find_duplicates_by_suffix_array(segments, length),
                _find_duplicates_by_digest(digests, length),
            ]
        )
        block_ids, starts, ends = spans[:, np.argsort(spans[0])]
        return parcels.pack_messages(
            messages["receiver"][0].as_py(), block_ids, start=starts, end=ends
        )

    def remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
        block = _sort_by_text(block)
        texts = TextBuffer(block["text"])
        starts, ends = merge_spans(
            parcels.unpack_column(spans, "start"), parcels.unpack_column(spans, "end")
        )
        result = {
            "rest": block["rest"],
            "text": texts.without(
                *_align_to_utf8_boundaries(texts.data, starts, ends)
            ).cast(pa.string()),
            "n_bytes": texts.lengths,
            "removed_spans": merge_spans_by_text(starts, ends, texts.offsets),
            "kept_bytes": texts.without(starts, ends),
        }
        return pa.table(result)

    partial_counts = blocks.each(emit_anchor_counts, parcels.schema("key", "count"))
    total_counts = partial_counts.groupBy("receiver").applyInArrow(
        sum_anchor_counts, parcels.schema("count")
    )
    shard_messages = blocks.each_with(
        total_counts, route_segments, _SHARD_MESSAGE_SCHEMA
    )
    duplicate_spans = shard_messages.groupBy("receiver").applyInArrow(
        find_duplicate_spans, parcels.schema("start", "end")
    )
    return blocks.rewrite(
        duplicate_spans,
        remove_spans,
        f"text STRING, n_bytes BIGINT, removed_spans {SPANS_TYPE}, kept_bytes BINARY",
    )


def _sort_by_text(block: pa.Table) -> pa.Table:
    """Sort a block by text so that its byte offsets are the same in every pass."""
    return block.sort_by("text")


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the anchor hash at each.

    The anchor is the minimum hash over n-grams one sixth of the window length, with ties going to the leftmost. It
    changes when a smaller hash enters the window or the current anchor leaves it.
    """
    ngram_length = max(length // 6, 1)
    prefix_length = min(ngram_length, 8)
    ngrams_per_window = length - ngram_length + 1
    change_offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[start : start + _WINDOW_BATCH_SIZE + length]
        prefixes = sliding_8byte_windows(chunk)[
            : len(chunk) - prefix_length + 1
        ] << np.uint64(64 - 8 * prefix_length)
        min_hashes = hashes = hash_windows(
            mix_hashes(prefixes), ngram_length, prefix_length
        )
        n_covered = 1
        while step := min(n_covered, ngrams_per_window - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        anchor_changed = is_run_start(min_hashes)
        anchor_changed[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        # Chunks overlap by one window, which was already processed in the previous chunk.
        anchor_changed[0] = start == 0
        change_offsets.append(start + np.flatnonzero(anchor_changed))
        anchors.append(min_hashes[anchor_changed])
    return np.concatenate(change_offsets), np.concatenate(anchors)


def _build_shard_messages(
    segments: Segments,
    is_shared: np.ndarray,
    is_hot: np.ndarray,
    length: int,
    n_shards: int,
) -> pa.Table:
    """Route shared segments to their anchor's shard, and hot-key segments to the block's own shard.

    Also emits a digest of each distinct window in the hot-key segments, partitioned by digest.
    """

    def build_messages(
        shards: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        data: pa.Array,
        is_digest: bool,
    ) -> pa.Table:
        order = np.argsort(shards, kind="stable")
        messages = parcels.pack_messages(
            segments.block, shards[order], start=starts[order], strings=sizes[order]
        )
        payload = pc.binary_join(
            build_list_array(data.take(order), messages["size"].to_numpy()), b""
        )
        return messages.append_column("bytes", payload).append_column(
            "digested", pa.repeat(is_digest, len(messages))
        )

    hot_starts, hot_ends = merge_spans(
        segments.starts[is_hot], (segments.starts + segments.sizes)[is_hot], True
    )
    shards = np.append(
        segments.anchors[is_shared] % n_shards, np.full(len(hot_starts), segments.block)
    )
    starts, sizes = np.append(segments.starts[is_shared], hot_starts), np.append(
        segments.sizes[is_shared], hot_ends - hot_starts
    )
    segment_messages = build_messages(
        shards,
        starts,
        sizes,
        segments.texts.slices(starts, starts + sizes + length - 1),
        False,
    )

    data, starts = segments.texts.data.data, concat_ranges(
        hot_starts, hot_ends - hot_starts
    )
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[start : start + length]) for start in starts),
        _DIGEST_DTYPE,
        len(starts),
    )
    distinct_digests, first_indices = np.unique(digests, return_index=True)
    values = pa.array(distinct_digests, pa.binary(distinct_digests.itemsize)).cast(
        pa.binary()
    )
    shards = distinct_digests.view(np.int64)[::2] % n_shards
    return pa.concat_tables(
        [
            segment_messages,
            build_messages(
                shards, starts[first_indices], np.ones_like(first_indices), values, True
            ),
        ]
    )


def _find_duplicates_by_suffix_array(segments: pa.Table, length: int) -> np.ndarray:
    """Return stacked block ids, starts and ends for the runs of duplicate windows in the shard's suffix array.

    Identical segments are deduplicated before sorting, and each suffix carries its segment's occurrence count.
    """
    sizes = parcels.unpack_column(segments, "strings")
    encoded = build_binary_array(
        TextBuffer(segments["bytes"]).data, sizes + length - 1
    ).dictionary_encode()
    distinct = TextBuffer(encoded.dictionary)
    dictionary_indices = encoded.indices.to_numpy()
    occurrences = np.zeros(len(distinct.data), np.uint8)
    window_counts = distinct.lengths - length + 1
    occurrences[concat_ranges(distinct.offsets[:-1], window_counts)] = np.repeat(
        np.minimum(np.bincount(dictionary_indices), 2), window_counts
    )
    is_duplicate = find_repeated_windows(distinct.data, occurrences, length)[
        concat_ranges(distinct.offsets[dictionary_indices], sizes)
    ]

    segment_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    run_starts, run_lengths = find_runs(np.where(is_duplicate, segment_indices, -1))
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    starts = (
        parcels.unpack_column(segments, "start") - lengths_to_offsets(sizes)[:-1]
    )[segment_indices[run_starts]] + run_starts
    return np.stack(
        [
            parcels.unpack_senders(segments)[segment_indices[run_starts]],
            starts,
            starts + run_lengths + length - 1,
        ]
    )


def _find_duplicates_by_digest(digests: pa.Table, length: int) -> np.ndarray:
    """Return stacked block ids, starts and ends for the windows whose digest was sent by more than one block."""
    _, inverse, counts = np.unique(
        TextBuffer(digests["bytes"]).data.view(_DIGEST_DTYPE),
        return_inverse=True,
        return_counts=True,
    )
    starts = parcels.unpack_column(digests, "start")
    return np.stack([parcels.unpack_senders(digests), starts, starts + length])[
        :, counts[inverse] > 1
    ]


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand byte spans so that they start and end on UTF-8 character boundaries."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return merge_spans(starts, ends)
