"""Jobs that run each corpus operator on a directory of tables and return one summary row per document or chunk.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
toxic). Jobs that train a model hold out one fold of the documents, so their results also show how well it generalises.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm.columns import text_or_empty, extract_words
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.host_quality import apply_quality_rules, measure_quality
from tallyhouse.llm.katz import train_katz
from tallyhouse.llm.language_id import identify_language, train_language_model
from tallyhouse.llm.lempel_ziv import remove_earlier_passages
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.ngrams import tokenize
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.simhash import with_components, with_simhash
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tokens import tokenize_and_chunk
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.sources.tables import table_path


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word passages that appear in an earlier document, and summarise each document's remaining text."""
    deduplicated = remove_earlier_passages(_read_documents(spark, sf_dir))
    digest = sha2(array_join(extract_words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id",
        "n_words",
        _total_removed_length().alias("n_removed"),
        digest.alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings, and summarise each document's remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        _total_removed_length().alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(coalesce("kept_bytes", lit(b"")), 256).alias("kept_sha256"),
    )


def katz_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a trigram model on 80% of the documents, and compute every document's log10 probability."""
    documents = _read_documents(spark, sf_dir).withColumn("held_out", _in_fold(1, 5))
    model = train_katz(tokenize(documents.where(~col("held_out"))))
    return model.training_scores.union(
        model.score(tokenize(documents.where("held_out")))
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict every document's language from its text alone."""
    documents = _read_documents(spark, sf_dir, "lang").withColumn(
        "held_out", _in_fold(0, 5)
    )
    predictions = identify_language(
        documents, train_language_model(documents.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score"), "code_bits"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark passages, and which items they match."""
    annotated = find_contamination(
        _read_documents(spark, sf_dir),
        spark.read.parquet(table_path(sf_dir, "benchmark")),
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics for every document, and flag those that pass both document- and host-level rules."""
    return apply_quality_rules(
        measure_quality(_read_documents(spark, sf_dir, "source")).drop("text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def toxicity_scores(
    spark: SparkSession, sf_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train a term-based toxicity model on 75% of the labels, and score every document from its text alone."""
    documents = _read_documents(spark, sf_dir)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    held_out = _in_fold(2, 4)
    return score_toxicity(
        documents, train_toxicity_model(documents, labels.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document of its near-duplicate cluster."""
    clustered = with_components(
        with_simhash(_read_documents(spark, sf_dir)).drop("text")
    )
    return clustered.select(
        "doc_id", format_string("%016x", "simhash").alias("fingerprint"), "component_id"
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize all documents, and return each chunk's position in the packed 4096-token training sequences."""
    return pack_pieces(
        tokenize_and_chunk(_read_documents(spark, sf_dir), tokenizer_path).drop("ids")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licence that each document's full text matches, if any, and the licences referenced in its lines."""
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "text_digest",
        "license_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
    )


def _read_documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents")).select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _total_removed_length() -> Column:
    return aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
