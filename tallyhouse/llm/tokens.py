"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    sum_segments,
)
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.shipping import broadcast_model
from tallyhouse.llm.texts import (
    TextBuffer,
    WordIndex,
    build_binary_array,
    build_list_array,
    iter_chunk_slices,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_CHUNK_BYTES = 6 << 20
_CACHE_BYTES = 40 << 20
_CHARS_PER_CALL = 1000
_PUNCTUATION = b"!,.:;?"

# The cache is used only if this text encodes to the same ids whole as when split into lowercased words and punctuation.
_PROBE_TEXT = "The  QUICK\tBrown fox, it's 2024.\n\nReally?! Naïve café:\r\n  x;y e.g. (3.14) 東京 Zebra."


class CachingTokenizer:
    """A tokenizer that caches token ids per word, since most words in natural text are repeats.

    It is designed to be broadcast: each worker process then keeps its own cache for the duration of the job.
    Case- or whitespace-sensitive tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text, without adding special tokens."""
        if self._tokenizer is None:
            self._load()
        return (
            self._encode_by_word(texts)
            if self._words_stand_alone
            else self._encode_whole(texts)
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._words_stand_alone = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffer = TextBuffer(texts)
        words = WordIndex(buffer, _find_punctuation_after_letters(buffer.data))
        vocabulary = words.vocabulary.cast(pa.string())
        # Special tokens are matched before case folding, so only lowercase alphabetic words here.
        vocabulary = pc.if_else(
            pc.utf8_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
        )
        ids = self._ids_of(vocabulary).take(words.ids)
        return ids.flatten().to_numpy(), sum_segments(
            ids.value_lengths().to_numpy(), words.offsets, np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        hits = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(
            hits.is_valid().to_numpy(zero_copy_only=False)
        )
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *self._code_words(uncached_words)])
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])

    def _code_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words in batches, using token offsets to map each token back to its word."""
        widths = pc.utf8_length(words).to_numpy() + 1
        for chunk in slice_by_weight(widths, _CHARS_PER_CALL):
            line = " ".join(words[chunk].to_numpy(zero_copy_only=False))
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            word_bounds = np.searchsorted(
                [start for start, _ in encoding.offsets],
                lengths_to_offsets(widths[chunk]),
            )
            yield build_list_array(
                pa.array(np.array(encoding.ids, np.uint32)), np.diff(word_bounds)
            )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    max_tokens: int = 4096,
    eos_token_id: int = 1
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of ``max_tokens`` (the last may be shorter).

    ``tokenizer_path`` is a ``tokenizers`` JSON file and defaults to ``DEFAULT_TOKENIZER`` in the directory set by the
    TOKENIZER_DIR environment variable. It is read on the driver and broadcast, so executors do not need the file.

    Returns ``doc_id``; ``piece``, a zero-based index; ``start``, the token offset in the document; ``length``;
    ``ids``, as little-endian unsigned 32-bit integers; and ``ids_crc32``. A null or empty text produces one piece
    containing ``eos_token_id``. Rows are not deduplicated, a null ``doc_id`` stays null, and other columns are dropped.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_bc = broadcast_model(
        documents.sparkSession, CachingTokenizer(path.read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, token_counts = tokenizer_bc.value.encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(token_counts), eos_token_id).astype(
                    "<u4", copy=False
                )
                n_pieces = token_counts // max_tokens + 1
                doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
                piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
                lengths = np.minimum(
                    token_counts[doc_indices] + 1 - piece_indices * max_tokens,
                    max_tokens,
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                }
                columns |= {"start": piece_indices * max_tokens, "length": lengths}
                yield pa.record_batch(
                    columns
                    | {"ids": build_binary_array(ids.view(np.uint8), 4 * lengths)}
                )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the positions of punctuation that follows an ASCII letter.

    Splitting there avoids a separate cache entry for each punctuated form of a word.
    """
    is_punctuation = np.zeros(256, bool)
    is_punctuation[list(_PUNCTUATION)] = True
    positions = np.flatnonzero(is_punctuation[data[1:]]) + 1
    return positions[(data[positions - 1] | 0x20) - np.uint8(ord("a")) < 26]
