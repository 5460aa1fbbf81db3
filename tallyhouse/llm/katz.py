"""Distributed training and scoring for an n-gram language model with Katz backoff (Katz 1987).

    P(w | h) = c*(h w) / c(h)          if h w was seen, with the Good-Turing discounted count c*
             = weight(h) * P(w | h')   otherwise, where h' is h without its first word

The backoff weight ``weight(h)`` is the probability mass freed by discounting in context h, divided by the mass that
h' assigns to words never seen after h, so each context's probabilities sum to 1. The mass freed from unigrams is
assigned to the unknown-word class.

N-grams are keyed by fingerprint and never pruned. The count and weight tables are partitioned by fingerprint range
and bucketed, so the model is never shuffled or broadcast. Each document block looks up each distinct n-gram only
once, which avoids hot keys; during training, the lookup responses are produced in the counting pass. Blocks are
processed in batches to limit how much shuffle data is on disk at a time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, floor, inline, posexplode

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    FINGERPRINT_BITS,
    is_run_start,
    find_runs,
    sort_with_indices,
)
from tallyhouse.llm.ngrams import (
    START,
    split_into_batches,
    compute_ngram_keys,
    count_tokens,
    get_batch_index,
)
from tallyhouse.llm.scratch import (
    BINARY_WRITE_OPTIONS,
    bucketed_table,
    passing_folder,
    passing_waves,
    stored,
)
from tallyhouse.llm.texts import TextBuffer, build_list_array
from tallyhouse.plans.checkpoints import new_scratch_path
from tallyhouse.sources.files import Folder

MAX_ORDER = 7

# Maximum number of batches per corpus. More batches use less disk, but each one scans the whole model when scoring.
MAX_BATCHES = 12

# Good-Turing discounting applies up to this count; Katz treats larger counts as reliable.
MAX_DISCOUNTED_COUNT = 5
# Reliable counts are still discounted by this much; otherwise a context with only such counts could not back off.
MIN_DISCOUNT = 0.01
# Used when the corpus is too small or too repetitive for Good-Turing to give a discount in the valid range.
FALLBACK_DISCOUNT = 0.5

_PARTITIONS_PER_BUCKET = 16
_MAX_BUCKETS = 100_000
_COUNTS_SCHEMA = (
    parcels.schema("key", "repeats") + ", singleton_key BINARY, tally ARRAY<BIGINT>"
)
_COUNTS_AND_RESPONSES_SCHEMA = (
    f"{_COUNTS_SCHEMA}, row BINARY, count BINARY, owned BINARY"
)
_WEIGHTS_SCHEMA = "receiver BIGINT, weight BINARY"
_SCORES_SCHEMA = "scores ARRAY<STRUCT<n_tokens BIGINT, n_known BIGINT, unigram_log10 DOUBLE, log10_probability DOUBLE>>"


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata. ``tallies[n - 1][c - 1]`` is the number of n-grams seen c times; the last bin is open-ended."""

    order: int
    key_range: int
    buckets: int
    tokens: int
    tallies: list[list[int]]

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.tallies[0])

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for this n-gram length, indexed by count; the last entry covers all higher counts."""
        counts_of_counts = np.array([0, *self.tallies[length - 1]], float)
        counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            adjusted_counts = (
                (counts + 1) * counts_of_counts[counts + 1] / counts_of_counts[counts]
            )
            discounts = (counts - adjusted_counts) / (
                1
                - (MAX_DISCOUNTED_COUNT + 1)
                * counts_of_counts[MAX_DISCOUNTED_COUNT + 1]
                / counts_of_counts[1]
            )
        is_valid = (discounts >= MIN_DISCOUNT) & (discounts < counts)
        return np.array(
            [0, *np.where(is_valid, discounts, FALLBACK_DISCOUNT), MIN_DISCOUNT]
        )

    @property
    def unknown_probability(self) -> float:
        """The unigram probability mass reserved for out-of-vocabulary words."""
        total_discount = (
            self.discounts(1).take(np.arange(len(self.tallies[0])) + 1, mode="clip")
            @ self.tallies[0]
        )
        return total_discount / self.tokens if self.tokens else 1.0


@dataclass(frozen=True)
class KatzModel:
    """A trained model: its summary, and the n-gram keys, counts and log10 backoff weights of each partition.

    Training already looks up every n-gram in its corpus, so it also produces ``training_scores``: the rows that
    ``score`` would return for the training corpus.
    """

    summary: ModelSummary
    table: DataFrame
    training_scores: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model from a directory written by ``train_katz``."""
        summary = ModelSummary(**spark.read.parquet(f"{path}/summary").first().asDict())
        with (
            bucketed_table(
                spark, f"{path}/counts", _COUNTS_SCHEMA, "receiver", summary.buckets
            ) as counts_table,
            bucketed_table(
                spark, f"{path}/weights", _WEIGHTS_SCHEMA, "receiver", summary.buckets
            ) as weights_table,
        ):
            ngrams = spark.table(counts_table).withColumn(
                "key", coalesce("key", "singleton_key")
            )
            model_df = ngrams.drop("singleton_key", "tally").join(
                spark.table(weights_table), "receiver", "left"
            )
        return cls(summary, model_df, spark.read.parquet(f"{path}/training_scores"))

    def score(self, corpus: DataFrame) -> DataFrame:
        """Score each document in a corpus from ``tokenize``, keeping all of its columns except the text.

        Adds ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``log10_probability`` under the model; and
        ``unigram_log10``, a unigram baseline with add-0.5 smoothing over the vocabulary and the unknown word.
        """
        summary = self.summary

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            stats = _BlockNgramStats(block, responses, summary)
            scores = stats.scores(
                parcels.unpack_column(stats.answers, "weight", np.float64)
            )
            return pa.table({"block": block["block"], "scores": scores})

        # Use fewer batches when the corpus is small relative to the model.
        batches = split_into_batches(
            corpus,
            min(
                math.ceil(
                    MAX_BATCHES * count_tokens(corpus) / (2 * summary.tokens + 1)
                ),
                MAX_BATCHES,
            ),
        )
        lookups = (_lookup_ngrams(batch, self.table, summary) for batch in batches)
        scored = [
            stored(blocks.applyInArrow(score_block, f"block BIGINT, {_SCORES_SCHEMA}"))
            for blocks in lookups
        ]
        return _attach_document_scores(corpus, reduce(DataFrame.union, scored))


def train_katz(
    corpus: DataFrame,
    path: str | None = None,
    *,
    order: int = 3,
    partition_tokens: int = 1 << 20,
) -> KatzModel:
    """Count all n-grams in a corpus from ``tokenize``, compute the backoff weights, and write both.

    ``path`` must not exist yet and defaults to a new directory under the shared checkpoint directory. Histories are
    padded with a start token. An empty corpus yields a model that treats every token as unknown, with probability 1.
    ``partition_tokens`` is the approximate maximum number of n-grams per partition; it does not affect the model.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    spark = corpus.sparkSession
    model_dir = Folder(spark, path or new_scratch_path(spark))
    if model_dir.holds("."):
        raise FileExistsError(model_dir.path)
    path = model_dir.path
    n_tokens = count_tokens(corpus)
    n_partitions = 1 << (n_tokens // partition_tokens).bit_length()
    n_buckets = max(
        order * n_partitions // _PARTITIONS_PER_BUCKET,
        spark.sparkContext.defaultParallelism,
    )
    summary = ModelSummary(
        order,
        (1 << FINGERPRINT_BITS) // n_partitions,
        min(n_buckets, _MAX_BUCKETS),
        n_tokens,
        [],
    )

    with (
        bucketed_table(
            spark, f"{path}/counts", _COUNTS_SCHEMA, "receiver", summary.buckets
        ) as counts_table,
        bucketed_table(
            spark, f"{path}/weights", _WEIGHTS_SCHEMA, "receiver", summary.buckets
        ) as weights_table,
        passing_waves(spark) as (responses_path, release_batch),
    ):
        batches = split_into_batches(corpus, MAX_BATCHES)
        responses = _write_counts(
            corpus, summary, counts_table, responses_path, len(batches)
        )
        summary = replace(
            summary,
            tallies=_compute_counts_of_counts(
                spark.table(counts_table), order, n_partitions
            ),
        )
        _write_weights(
            corpus,
            _iter_batch_responses(batches, responses, release_batch),
            summary,
            weights_table,
            f"{path}/training_scores",
        )
    spark.createDataFrame(pa.Table.from_pylist([asdict(summary)])).write.parquet(
        f"{path}/summary"
    )
    return KatzModel.load(spark, path)


class _BlockNgramStats:
    """Model statistics for one block, indexed by n-gram length and the slot at which the n-gram ends."""

    def __init__(self, block: pa.Table, responses: pa.Table, summary: ModelSummary):
        self.summary = summary
        self.answers = responses.sort_by("sender")
        self.counts = parcels.unpack_column(self.answers, "count")
        token_ids, keys_by_length = compute_ngram_keys(block, summary.order)
        self.document_starts = np.flatnonzero(token_ids == START)
        self.tokens = np.flatnonzero(token_ids != START)
        self.entries, offset = {}, 0
        for length, keys in enumerate(keys_by_length, 1):
            sort_order, sorted_keys = sort_with_indices(keys)
            entry_indices = np.cumsum(is_run_start(sorted_keys), dtype=np.int32) + (
                offset - 1
            )
            self.entries[length], offset = (
                np.empty_like(entry_indices),
                int(entry_indices[-1]) + 1,
            )
            self.entries[length][sort_order] = entry_indices

    def seen_probability(self, length: int, slots: np.ndarray) -> np.ndarray:
        """Return the discounted probability ``c*(h w) / c(h)`` of n-grams seen in training."""
        counts = self.counts[self.entries[length][slots]]
        context_counts = (
            self.counts[self.entries[length - 1][slots - 1]]
            if length > 1
            else self.summary.tokens
        )
        return (
            counts - self.summary.discounts(length).take(counts, mode="clip")
        ) / context_counts

    def log10_probability(
        self, length: int, slots: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score the token at each slot with recursive Katz backoff, given the preceding ``length - 1`` tokens."""
        if length == 0:
            return np.full(len(slots), math.log10(self.summary.unknown_probability))
        is_seen = self.counts[self.entries[length][slots]] > 0
        unseen_slots = slots[~is_seen]
        backoff = (
            weights[self.entries[length - 1][unseen_slots - 1]] if length > 1 else 0
        )
        result = np.empty(len(slots))
        result[is_seen] = np.log10(self.seen_probability(length, slots[is_seen]))
        result[~is_seen] = backoff + self.log10_probability(
            length - 1, unseen_slots, weights
        )
        return result

    def scores(self, weights: np.ndarray) -> pa.Array:
        """Return the block's document scores as a single list, given the backoff weight of each requested n-gram."""
        counts = self.counts[self.entries[1][self.tokens]]
        token_metrics = {
            "n_tokens": np.ones(len(counts), np.int64),
            "n_known": np.minimum(counts, 1),
            "unigram_log10": np.log10(
                (counts + 0.5)
                / (self.summary.tokens + 0.5 * (self.summary.vocabulary + 1))
            ),
            "log10_probability": self.log10_probability(
                self.summary.order, self.tokens, weights
            ),
        }
        doc_offsets = self.document_starts - np.arange(len(self.document_starts))
        totals = [
            np.add.reduceat(values, doc_offsets) for values in token_metrics.values()
        ]
        return build_list_array(
            pa.StructArray.from_arrays(totals, list(token_metrics)),
            np.array([len(doc_offsets)]),
        )

    def context_masses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the table rows of a training block's contexts, with partial sums of their freed and covered mass.

        Both are summed over a context's distinct next words: freed mass is removed by discounting, and covered mass
        is assigned by the lower-order context. To avoid double counting, only the block that owns an n-gram adds it.
        """
        is_owned = parcels.unpack_column(self.answers, "owned") > 0
        freed, covered = np.zeros((2, len(self.counts)))
        for length in range(2, self.summary.order + 1):
            slots = self._one_slot_each(length, is_owned)
            counts = self.counts[self.entries[length][slots]]
            contexts = self.entries[length - 1][slots - 1]
            freed += np.bincount(
                contexts,
                self.summary.discounts(length).take(counts, mode="clip"),
                len(freed),
            )
            covered += np.bincount(
                contexts, self.seen_probability(length - 1, slots), len(freed)
            )
        nonzero = np.flatnonzero(freed)
        packed_rows = self.answers.select(["sender", "size", "row"]).rename_columns(
            ["receiver", "size", "key"]
        )
        return (
            parcels.unpack_keys(packed_rows, self.summary.key_range)[nonzero],
            freed[nonzero] / self.counts[nonzero],
            covered[nonzero],
        )

    def _one_slot_each(self, length: int, wanted: np.ndarray) -> np.ndarray:
        """Return one representative end slot for each n-gram of this length selected by the ``wanted`` mask."""
        slots = np.full(len(wanted), -1)
        slots[self.entries[length][self.tokens]] = self.tokens
        return slots[wanted & (slots >= 0)]


def _attach_document_scores(corpus: DataFrame, scored_blocks: DataFrame) -> DataFrame:
    """Append the score columns to each document, replacing any existing columns with the same names."""
    joined = corpus.join(scored_blocks, "block").select(
        inline(arrays_zip("documents", "scores"))
    )
    document_fields, score_fields = (column.dataType.names for column in joined.schema)
    document_cols = [
        col("documents")[name].alias(name)
        for name in document_fields
        if name.lower() not in score_fields
    ]
    return joined.select(*document_cols, "scores.*")


def _distinct_ngrams(
    corpus: DataFrame, summary: ModelSummary, histories: range, counted: bool
) -> DataFrame:
    """Pack each block's distinct n-grams for the given history lengths into messages, with counts if ``counted``."""

    def scatter_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in record_batches for row in range(len(batch))
        ):
            for keys in compute_ngram_keys(block, histories.stop)[1][histories.start :]:
                distinct_keys, counts = np.unique(keys, return_counts=True)
                columns = {"count": counts} if counted else {}
                messages = parcels.scatter(
                    block["block"][0].as_py(),
                    distinct_keys,
                    summary.key_range,
                    **columns,
                )
                yield from messages.to_batches()

    schema = parcels.schema("key", "count") if counted else parcels.schema("key")
    return corpus.select("block", "slots", "hashes", "ids").mapInArrow(
        scatter_ngrams, schema
    )


def _lookup_ngrams(
    corpus: DataFrame, model_df: DataFrame, summary: ModelSummary
) -> PandasCogroupedOps:
    """Look up the count and backoff weight of each block's n-grams, and cogroup the blocks with the responses."""

    def lookup_partition(partition: pa.Table, requests: pa.Table) -> pa.Table:
        requested_keys = parcels.unpack_keys(requests, summary.key_range)
        counts = np.zeros(len(requested_keys), np.int64)
        weights = np.zeros(len(requested_keys))
        for entries in (partition.slice(row, 1) for row in range(len(partition))):
            keys = parcels.unpack_keys(entries, summary.key_range)
            rows = np.searchsorted(keys, requested_keys)
            matched = np.flatnonzero(keys.take(rows, mode="clip") == requested_keys)
            counts[matched] = (
                parcels.unpack_column(entries, "repeats")[rows[matched]] + 1
            )
            if keys[0] >> FINGERPRINT_BITS < summary.order - 1:
                weights[matched] = _lookup_weights(entries, rows[matched])
        return parcels.build_responses(requests, count=counts, weight=weights)

    requests = _distinct_ngrams(
        corpus, summary, range(summary.order), counted=False
    ).groupBy("receiver")
    responses = (
        model_df.groupBy("receiver")
        .cogroup(requests)
        .applyInArrow(lookup_partition, parcels.schema("count", "weight"))
    )
    return (
        corpus.drop("documents").groupBy("block").cogroup(responses.groupBy("receiver"))
    )


def _iter_batch_responses(
    batches: list[DataFrame], responses: DataFrame, release_batch: Callable[[int], None]
) -> Iterator[PandasCogroupedOps]:
    """Yield each batch's training blocks cogrouped with their responses, releasing those before the next batch."""
    for batch_index, blocks in enumerate(batches):
        batch_responses = responses.where(col("wave") == batch_index).drop("wave")
        yield blocks.drop("documents").groupBy("block").cogroup(
            batch_responses.groupBy("receiver")
        )
        release_batch(batch_index)


def _lookup_weights(entries: pa.Table, rows: np.ndarray) -> np.ndarray:
    """Return the weights at ``rows``. N-grams past a partition's last context only end documents and default to 0."""
    return np.append(TextBuffer(entries["weight"]).data.view(np.float64), 0).take(
        rows, mode="clip"
    )


def _write_counts(
    corpus: DataFrame,
    summary: ModelSummary,
    target_table: str,
    responses_path: str,
    n_batches: int,
) -> DataFrame:
    """Write one row of n-gram counts per partition, with a separate row for its highest-order singletons.

    Returns the responses for each block's n-grams, partitioned by ``wave`` (the batch index): their ``count``, their
    ``row`` if they can be a context, and an ``owned`` flag that is set for the first block containing them.
    """
    spark = corpus.sparkSession

    def build_counts_row(
        keys: np.ndarray, counts: np.ndarray, singletons: bool
    ) -> pa.Table:
        non_padding_counts = counts[keys & ((1 << FINGERPRINT_BITS) - 1) > 0]
        counts_of_counts = np.bincount(
            np.minimum(non_padding_counts, MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )[1:]
        row = parcels.scatter(0, keys, summary.key_range, repeats=counts - 1)
        key_columns = [row["key"], pa.nulls(1, pa.binary())]
        key, singleton_key = reversed(key_columns) if singletons else key_columns
        columns = dict(zip(row.column_names, row.columns))
        return pa.table(
            columns
            | {"key": key, "singleton_key": singleton_key, "tally": [counts_of_counts]}
        )

    def build_block_responses(
        messages: pa.Table, rows: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Pack row indices as keys, with one range per block. A block's rows are sorted because its keys were."""
        block_ids = messages["sender"].to_numpy()
        row_range = int(rows.max()) + 1
        row_keys = (
            np.searchsorted(block_ids, parcels.unpack_senders(messages)) * row_range
            + rows
        )
        responses = parcels.scatter(
            messages["receiver"][0].as_py(), row_keys, row_range, **columns
        )
        return responses.rename_columns({"key": "row"}).set_column(
            0, "receiver", messages["sender"]
        )

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        sort_order, keys = sort_with_indices(
            parcels.unpack_keys(messages, summary.key_range)
        )
        run_starts, run_lengths = find_runs(keys)
        rows = np.empty_like(sort_order)
        is_owned = np.zeros(len(sort_order), bool)
        rows[sort_order], is_owned[sort_order[run_starts]] = (
            np.repeat(np.arange(len(run_starts)), run_lengths),
            True,
        )
        keys, counts = keys[run_starts], np.add.reduceat(
            parcels.unpack_column(messages, "count")[sort_order], run_starts
        )
        is_highest_order = keys[0] >> FINGERPRINT_BITS == summary.order - 1
        is_singleton = (counts == 1) & is_highest_order
        masks = {
            singletons: mask
            for singletons, mask in ((False, ~is_singleton), (True, is_singleton))
            if mask.any()
        }
        count_rows = [
            build_counts_row(keys[mask], counts[mask], singletons)
            for singletons, mask in masks.items()
        ]
        responses = build_block_responses(
            messages,
            np.zeros_like(rows) if is_highest_order else rows,
            count=counts[rows],
            owned=is_owned,
        )
        return pa.concat_tables([*count_rows, responses], promote_options="default")

    # The highest-order n-grams produce the largest shuffle, so count them first, while disk usage is low.
    for length in range(summary.order, 0, -1):
        messages = _distinct_ngrams(
            corpus, summary, range(length - 1, length), counted=True
        )
        by_partition = messages.repartition(summary.buckets, "receiver").groupBy(
            "receiver"
        )
        # Stage the output: a statement can write to only one table, and the responses must stay out of the model.
        with passing_folder(spark) as staging_dir:
            by_partition.applyInArrow(
                aggregate_counts, _COUNTS_AND_RESPONSES_SCHEMA
            ).write.options(**BINARY_WRITE_OPTIONS).parquet(staging_dir)
            staged = spark.read.schema(_COUNTS_AND_RESPONSES_SCHEMA).parquet(
                staging_dir
            )
            staged.where("tally IS NOT NULL").drop(
                "row", "count", "owned"
            ).write.insertInto(target_table)
            responses = staged.where("tally IS NULL").select(
                "receiver", "sender", "size", "row", "count", "owned"
            )
            responses = responses.withColumn(
                "wave", get_batch_index(col("receiver"), n_batches)
            )
            responses.write.options(**BINARY_WRITE_OPTIONS).parquet(
                responses_path, mode="append", partitionBy="wave"
            )
    return spark.read.schema(responses.schema).parquet(responses_path)


def _compute_counts_of_counts(
    counts: DataFrame, order: int, n_partitions: int
) -> list[list[int]]:
    counts_of_counts = np.zeros((order, MAX_DISCOUNTED_COUNT + 2), np.int64)
    exploded = counts.select(
        floor(col("receiver") / n_partitions).alias("row"), posexplode("tally")
    )
    for row, column, total in exploded.groupBy("row", "pos").sum("col").collect():
        counts_of_counts[row, column] = total
    return counts_of_counts.tolist()


def _write_weights(
    corpus: DataFrame,
    cogrouped_batches: Iterator[PandasCogroupedOps],
    summary: ModelSummary,
    target_table: str,
    scores_path: str,
) -> None:
    """Sum context masses per batch and normalise them into weights. Scores share the shuffle, keyed by ``-block``."""
    spark = corpus.sparkSession
    masses_schema = f"{parcels.schema('key', 'freed', 'covered')}, {_SCORES_SCHEMA}"

    def compute_block_masses(block: pa.Table, responses: pa.Table) -> pa.Table:
        stats = _BlockNgramStats(block, responses, summary)
        rows, freed, covered = stats.context_masses()
        messages = parcels.scatter(
            0, rows, summary.key_range, freed=freed, covered=covered
        )
        # Training tokens never back off, so they can be scored without weights.
        scores = pa.table(
            {
                "receiver": [-block["block"][0].as_py()],
                "scores": stats.scores(np.empty(0)),
            }
        )
        return pa.concat_tables([messages, scores], promote_options="default")

    def sum_by_context(
        messages: pa.Table,
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        first_row = messages["receiver"][0].as_py() * summary.key_range
        rows = parcels.unpack_keys(messages, summary.key_range) - first_row
        freed, covered = (
            np.bincount(rows, parcels.unpack_column(messages, name, np.float64))
            for name in ("freed", "covered")
        )
        contexts = np.flatnonzero(freed)
        return first_row, contexts, freed[contexts], covered[contexts]

    def aggregate_masses(messages: pa.Table) -> pa.Table:
        if messages["receiver"][0].as_py() < 0:
            return messages
        first_row, contexts, freed, covered = sum_by_context(messages)
        partial_sums = parcels.scatter(
            0, first_row + contexts, summary.key_range, freed=freed, covered=covered
        )
        return partial_sums.append_column("scores", messages["scores"][:1])

    def compute_backoff_weights(messages: pa.Table) -> pa.Table:
        _, contexts, freed, covered = sum_by_context(messages)
        weights = np.zeros(contexts[-1] + 1)
        weights[contexts] = np.log10(
            freed / np.maximum(1 - covered, np.finfo(float).eps)
        )
        return pa.table(
            {"receiver": messages["receiver"][:1], "weight": [weights.tobytes()]}
        )

    with (
        passing_folder(spark) as staging_dir,
        bucketed_table(
            spark, staging_dir, masses_schema, "receiver", summary.buckets
        ) as staging_table,
    ):
        for batch in cogrouped_batches:
            messages = batch.applyInArrow(compute_block_masses, masses_schema)
            by_partition = messages.repartition(summary.buckets, "receiver").groupBy(
                "receiver"
            )
            by_partition.applyInArrow(aggregate_masses, masses_schema).write.insertInto(
                staging_table
            )
        by_partition = (
            spark.table(staging_table)
            .where("receiver >= 0")
            .drop("scores")
            .groupBy("receiver")
        )
        by_partition.applyInArrow(
            compute_backoff_weights, _WEIGHTS_SCHEMA
        ).write.insertInto(target_table)
        scored_blocks = (
            spark.table(staging_table)
            .where("receiver < 0")
            .selectExpr("-receiver AS block", "scores")
        )
        _attach_document_scores(corpus, scored_blocks).write.parquet(scores_path)
