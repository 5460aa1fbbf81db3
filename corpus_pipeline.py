"""From raw documents to packed training sequences, with the operators of ``tallyhouse.llm``.

Each stage takes the session, the documents that the stage before has kept, and the folder of source tables. All
but the last return the columns that they were given. Every stage accepts nulls, repeated rows and no rows at all,
with the results that its operator's docstring states.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm.columns import struct_excluding
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.language_id import (
    LETTER_PATTERN,
    identify_language,
    train_language_model,
)
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.scratch import stored
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tokens import tokenize_and_chunk
from tallyhouse.sources.tables import table_path

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no letters or a low confidence score.

    If there are no labeled documents to train on, only documents with no letters are dropped.
    """
    model = train_language_model(docs)
    if not model.trees:
        return docs.where(col("text").rlike(LETTER_PATTERN))
    predictions = identify_language(_with_original_row(docs), model)
    return predictions.where(col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "original.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings, update ``n_chars``, and drop documents that become empty."""
    deduped = remove_repeated_bytes(
        docs.select("doc_id", "text", struct_excluding(docs, "text").alias("original"))
    )
    changed = size("removed_spans") > 0
    columns = {name: col("original")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(changed, length("text")).otherwise(columns["n_chars"])
    return deduped.where(~changed | (col("text") != "")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the ``benchmark`` table."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return drop_contaminated(
        find_contamination(_with_original_row(docs), benchmark)
    ).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks and their token IDs into sequences of up to 4096 tokens."""
    return pack_pieces(tokenize_and_chunk(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the full row in a struct so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct_excluding(docs).alias("original"))
