"""Schema-agnostic column expressions and join helpers for adding columns to a DataFrame."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

SPACE_SEPARATED_WORD = r"[^\x20\x09-\x0D]+"

# Any key outside the top MAX_HOT_KEYS by frequency accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of Unicode version and locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = SPACE_SEPARATED_WORD) -> Column:
    """Return all matches of a word pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, to distinguish documents with duplicate or null ids."""
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def struct_excluding(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a struct that can later be expanded with ``.*``."""
    names = [name for name in df.columns if name.lower() not in excluded]
    return F.struct(*(col("`" + name.replace("`", "``") + "`") for name in names))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def attach(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column, which must be unique. Intended for join keys without skew."""
    match_col = unique_column_name(df, "_found")
    return expand_struct(
        _left_join(df, key, lookup_df, match_col), col(match_col)
    ).drop(match_col)


def attach_with_skew_handling(
    df: DataFrame, key: Column, lookup_df: DataFrame, frequency_col: str
) -> DataFrame:
    """Left join like ``attach``, but for skewed keys. ``frequency_col`` of ``lookup_df`` holds the row count per key.

    The ``MAX_HOT_KEYS`` most frequent keys are broadcast. Rows that match them are salted by ``doc_id``, so they
    are evenly distributed in the shuffle join that handles the remaining keys. The join is null-safe.
    """
    hot_col = unique_column_name(df, "_hot")
    cold_col = unique_column_name(df, "_cold")

    def add_salt(value: Column, salt: Column) -> Column:
        return F.struct(value.alias("value"), salt.cast("long").alias("salt"))

    lookup_df = lookup_df.withColumn("key", add_salt(col("key"), lit(0)))
    hot_keys_df = lookup_df.orderBy(desc(frequency_col), "key").limit(MAX_HOT_KEYS)
    df = _left_join(df, add_salt(key, lit(0)), broadcast(hot_keys_df), hot_col)
    df = _left_join(
        df,
        add_salt(key, when(col(hot_col).isNull(), 0).otherwise(xxhash64("doc_id"))),
        lookup_df,
        cold_col,
    )
    return expand_struct(df, coalesce(hot_col, cold_col)).drop(hot_col, cold_col)


def _left_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, match_col: str
) -> DataFrame:
    key_col = unique_column_name(df, "_key")
    packed_df = lookup_df.select(
        col("key").alias(key_col), struct_excluding(lookup_df, "key").alias(match_col)
    )
    return df.withColumn(key_col, key).join(packed_df, key_col, "left").drop(key_col)
