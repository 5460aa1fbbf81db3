"""Flat byte and word arrays over a batch of texts, for vectorized processing within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import merge_spans, lengths_to_offsets, slice_by_weight

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` of whole texts, so working arrays do not grow with Spark's batch size."""
    return slice_by_weight(byte_lengths(texts) + 1, chunk_bytes)


def build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` into consecutive values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def build_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class TextBuffer:
    """String or binary values concatenated into one byte buffer. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
        self.present = texts.is_valid()
        self.lengths = byte_lengths(texts)
        self.offsets = lengths_to_offsets(self.lengths)
        values = texts.cast(pa.binary()).fill_null(b"")
        joined = (
            values
            if len(values) == 1
            else pc.binary_join(build_list_array(values, np.array([len(values)])), b"")
        )
        self.data = np.frombuffer(joined[0].as_buffer(), np.uint8)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each half-open span."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each text with the given spans removed, preserving nulls.

        Spans must be sorted and disjoint, and must not cross text boundaries.
        """
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        n_removed = np.bincount(
            self.owners(starts), ends - starts, len(self.lengths)
        ).astype(np.int64)
        return pc.if_else(
            self.present,
            build_binary_array(self.data[keep_mask], self.lengths - n_removed),
            None,
        )


class WordIndex:
    """An index of the words in a text buffer: maximal runs of bytes other than space, tab, LF, VT, FF and CR.

    Words are dictionary-encoded: ``ids`` holds each word's index into the distinct values in ``vocabulary``.
    ``starts`` and ``ends`` are byte positions, and ``offsets`` delimits the words of each text.
    """

    def __init__(self, buffer: TextBuffer, split_positions: np.ndarray | None = None):
        """Index the words, forcing a word boundary before each byte position in ``split_positions``."""
        is_word_byte = (buffer.data != 0x20) & (buffer.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[buffer.offsets] = False
        if split_positions is not None:
            continues_word[split_positions] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, buffer.offsets)
        encoded = build_binary_array(
            buffer.data[is_word_byte], self.ends - self.starts
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )


def merge_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge each text's overlapping or adjacent spans into a ``SPANS_TYPE`` array of text-relative positions."""
    # Pad each text by one position so that spans in adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + rows, ends + rows, touching=True)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return build_list_array(spans, np.bincount(rows, minlength=len(offsets) - 1))
