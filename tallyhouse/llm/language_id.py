"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a PPM model (Cleary and Witten 1984) over UTF-8 bytes, with Moffat's escape method C and full
exclusion. Counts are frozen after training, so a byte's code length depends only on its context and a batch
of texts can be scored at once.

A string of up to seven bytes is packed into one integer: a sentinel 1 bit followed by its bytes. Dropping the first
byte gives its parent in the context tree, and dropping the last gives the context in which that byte was seen.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    left,
    lit,
    xxhash64,
)

from tallyhouse.llm.arrays import sliding_8byte_windows, find_runs, sum_segments
from tallyhouse.llm.columns import text_or_empty, expand_struct
from tallyhouse.llm.shipping import broadcast_model
from tallyhouse.llm.texts import TextBuffer, iter_chunk_slices

UNDETERMINED = "und"
MAX_ORDER = 6
LETTER_PATTERN = r"\p{L}"
_ROOT_CONTEXT = 1
_CHUNK_BYTES = 2 << 20


class ContextTree:
    """PPM context tree for one language, storing byte and escape code lengths in bits."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        """Build the tree from sorted ``strings`` (each a context plus its next byte) and their ``counts``."""
        run_starts, n_distinct_bytes = find_runs(strings >> 8)
        self.strings = strings
        self.contexts = strings[run_starts] >> 8
        # In method C, the escape count is the number of distinct bytes seen in the context.
        totals = np.add.reduceat(counts, run_starts) + n_distinct_bytes
        self.byte_bits = np.log2(np.repeat(totals, n_distinct_bytes) / counts)

        # After an escape, the shorter context excludes bytes seen in the longer one, raising the probability of the
        # rest. This adjustment depends only on the longer context, so it is included in that context's escape cost.
        parents = np.searchsorted(self.contexts, _drop_first_byte(self.contexts[1:]))
        counts_in_parent = counts[np.searchsorted(strings, _drop_first_byte(strings))]
        excluded_counts = np.add.reduceat(counts_in_parent, run_starts)[1:]
        remaining_mass = np.append(
            (256 - n_distinct_bytes[0]) / 256, 1 - excluded_counts / totals[parents]
        )
        self.escape_bits = np.log2(totals / n_distinct_bytes * remaining_mass)

    def code_lengths(self, strings: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each string's last byte, escaping to shorter contexts until it is found."""
        bits = np.zeros(len(strings))
        pending = np.arange(len(strings))
        while len(pending):
            indices, is_seen = _search_sorted(self.strings, strings)
            bits[pending[is_seen]] += self.byte_bits[indices[is_seen]]
            pending = pending[~is_seen]
            strings = strings[~is_seen]
            indices, has_context = _search_sorted(self.contexts, strings >> 8)
            bits[pending[has_context]] += self.escape_bits[indices[has_context]]
            at_root = strings >> 8 == _ROOT_CONTEXT
            bits[pending[at_root]] += 8
            pending = pending[~at_root]
            strings = _drop_first_byte(strings[~at_root])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            buffer = TextBuffer(texts[chunk])
            encoded = pa.array(
                _encode_byte_ngrams(buffer, self.order)
            ).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            sort_order = np.argsort(distinct_ngrams)
            ngram_bits = np.empty(len(distinct_ngrams))
            for column, tree in enumerate(self.trees.values()):
                ngram_bits[sort_order] = tree.code_lengths(distinct_ngrams[sort_order])
                bits[chunk, column] = sum_segments(
                    ngram_bits.take(indices), buffer.offsets
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, returning a struct of the columns that ``identify_language`` adds."""
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        is_classifiable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        labels = pa.array([UNDETERMINED, *self.trees]).take(
            np.where(is_classifiable, bits.argmin(axis=1) + 1, 0)
        )
        posterior = np.where(
            is_classifiable, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0
        )
        fields = [
            labels,
            pa.array(posterior),
            pa.array(min_bits, mask=~is_classifiable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "lang_score", "code_bits"]
        )


def train_language_model(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    max_training_chars: int = 4 << 20,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` of labelled documents.

    The model is fitted on a sample of at most ``max_training_chars`` characters, split equally between the
    languages. This bounds the model size, as each byte adds at most ``order + 1`` entries. Sampling is hash-based,
    so it does not depend on partitioning, and texts are deduplicated.

    Rows with a null language or a null or empty text are ignored. If no rows remain, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")

    def count_byte_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                ngrams = _encode_byte_ngrams(
                    TextBuffer(batch["text"].filter(pc.equal(batch["lang"], lang))),
                    order,
                )
                while len(ngrams):
                    distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "string": distinct_ngrams,
                            "n": counts,
                        }
                    )
                    ngrams = _drop_first_byte(ngrams[ngrams >> 8 != _ROOT_CONTEXT])

    sample_df = _sample_training_texts(labelled_df, max_training_chars, max_languages)
    partial_counts = sample_df.mapInArrow(
        count_byte_ngrams, "lang STRING, string BIGINT, n BIGINT"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "string")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("string")
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["string"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text against every language, in a single pass and without a shuffle.

    Adds ``lang_pred``; ``lang_score``, its posterior probability under a uniform prior; and ``code_bits``, the
    text's code length under that language. Ties are broken by language name. If a text is null or has no letters,
    or the model has no languages, the result is ``und`` with score 0 and null bits.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @arrow_udf("lang_pred STRING, lang_score DOUBLE, code_bits DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.predict(texts)

    return expand_struct(documents, predict(text_or_empty()))


def _sample_training_texts(
    labelled_df: DataFrame, max_chars: int, max_languages: int
) -> DataFrame:
    """Sample each language's distinct texts in hash order, up to its character budget."""
    df = labelled_df.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    df = df.where(col("lang").isNotNull() & (col("text") != ""))
    df = df.withColumns(
        {"draw": xxhash64("text") / 2.0**64 + 0.5, "chars": F.length("text")}
    )
    distinct_df = df.select("lang", "draw", "chars").distinct()
    lang_stats = (
        distinct_df.groupBy("lang")
        .agg(F.sum("chars"), F.min("draw"))
        .take(max_languages + 1)
    )
    if len(lang_stats) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    char_budget = max(max_chars // max(len(lang_stats), 1), 1)

    # Pre-filter by hash so that only about twice the budget is shuffled to the task that ranks a language's texts.
    cutoffs = [
        value
        for lang, n_chars, min_hash in lang_stats
        for value in (lang, max(2 * char_budget / n_chars, min_hash))
    ]
    cutoff = create_map(*map(lit, cutoffs)).cast("map<string,double>")[col("lang")]
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_chars = char_budget - coalesce(
        F.sum("chars").over(preceding_window), lit(0)
    )
    sample_df = (
        df.where(col("draw") <= cutoff)
        .distinct()
        .withColumn("room", remaining_chars)
        .where(col("room") > 0)
    )
    return sample_df.select("lang", left("text", col("room").cast("int")).alias("text"))


def _encode_byte_ngrams(texts: TextBuffer, order: int) -> np.ndarray:
    """Pack each byte and up to ``order`` preceding bytes from the same text into an integer."""
    trailing_windows = sliding_8byte_windows(
        np.concatenate([np.zeros(7, np.uint8), texts.data]), ">i8"
    )[: len(texts.data)]
    ngrams = _last_bytes(trailing_windows.astype(np.int64), order + 1)
    for depth in range(order):
        positions = texts.offsets[:-1][texts.lengths > depth] + depth
        ngrams[positions] = _last_bytes(ngrams[positions], depth + 1)
    return ngrams


def _last_bytes(strings: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return strings & (sentinel_bit - 1) | sentinel_bit


def _drop_first_byte(strings: np.ndarray) -> np.ndarray:
    lengths = np.frexp(strings)[1].astype(np.int64) // 8
    return _last_bytes(strings, lengths - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array, returning each key's index and whether it was found."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
