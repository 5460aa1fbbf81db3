"""Column statistics and data dictionaries for any table. Each function scans a column only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StructField

from tallyhouse.functions.sketches import (
    estimate_distinct,
    distinct_sketch,
    merge_sketches,
    to_sketch_input,
)
from tallyhouse.functions.text import literal, quoted
from tallyhouse.operators.aggregates import (
    named,
    union_by_name,
    union_with_labels,
    summarize,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.stored import create_empty_df

SKETCH_MERGE_GROUPS = 1024

DATA_DICTIONARY_SCHEMA = "column_name STRING, position INT, data_type STRING, comment STRING, row_count BIGINT, null_count BIGINT"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count, and min and max as strings.

    Each column is scanned separately and grouped by value, which distributes the work across the cluster
    regardless of cardinality. With columnar files, those reads add up to one scan of the table.
    """
    profiles = []
    for column in df.schema:
        counts = summarize(df, {"value": _to_comparable(column)}, n="count(*)")
        profiles.append(
            counts.selectExpr(
                f"{literal(column.name)} AS column_name",
                "coalesce(sum(n), 0) AS row_count",
                "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS null_count",
                "count(value) AS distinct_count",
                f"{_as_text('min(value)', column)} AS min_value",
                f"{_as_text('max(value)', column)} AS max_value",
            )
        )
    return union_by_name(profiles)


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count.

    Sketches are shuffled instead of raw values. They are merged in two stages, because the many tasks of a large
    scan would overload a single reducer.
    """
    aliases = {column.name: f"column{index}" for index, column in enumerate(df.schema)}
    hashes = {
        aliases[column.name]: to_sketch_input(_to_comparable(column))
        for column in df.schema
    }
    partial_aggs = {"scanned": "count(*)"}
    row_exprs = []
    for name, alias in aliases.items():
        partial_aggs |= {
            f"{alias}_filled": f"count({alias})",
            f"{alias}_sketch": distinct_sketch(alias),
        }
        row_count = "coalesce(sum(scanned), 0)"
        non_null_count = f"coalesce(sum({alias}_filled), 0)"
        distinct_count = estimate_distinct(
            merge_sketches(f"{alias}_sketch"), at_most=non_null_count
        )
        row_exprs.append(
            f"{literal(name)}, {row_count}, {row_count} - {non_null_count}, {distinct_count}"
        )
    hashed_df = df.selectExpr(
        *named(hashes), f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS share"
    )
    output_columns = ["column_name", "row_count", "null_count", "approx_distinct"]
    return _aggregate_to_rows(
        summarize(hashed_df, ["share"], **partial_aggs), row_exprs, output_columns
    )


def build_data_dictionary(
    tables: Mapping[str, DataFrame], search_term: str = ""
) -> DataFrame:
    """List the columns whose table name, column name or comment contains ``search_term``, with row and null counts.

    The search is case-insensitive and runs on the schemas, so only matching columns are read.
    """
    return union_with_labels(
        "table_name",
        {
            table: _build_dictionary_entries(table, df, search_term)
            for table, df in tables.items()
        },
    )


def _build_dictionary_entries(table: str, df: DataFrame, search_term: str) -> DataFrame:
    row_exprs = []
    for position, column in enumerate(df.schema, 1):
        comment = column.metadata.get("comment")
        if any(
            search_term.casefold() in text.casefold()
            for text in (table, column.name, comment or "")
        ):
            data_type = (
                column.dataType.simpleString().partition("<")[0].removesuffix("_ntz")
            )
            comment_expr = "string(NULL)" if comment is None else literal(comment)
            counts = f"count(*), count(*) - count({quoted(column.name)})"
            row_exprs.append(
                f"{literal(column.name)}, {position}, {literal(data_type)}, {comment_expr}, {counts}"
            )
    empty_df = create_empty_df(df.sparkSession, DATA_DICTIONARY_SCHEMA)
    return (
        _aggregate_to_rows(df, row_exprs, empty_df.columns) if row_exprs else empty_df
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``value`` and ``row_count`` for each non-null value of each column."""

    def unpivot_values(df: DataFrame) -> DataFrame:
        strings_df = df.select(
            [col(quoted(column)).cast("string") for column in df.columns]
        )
        return strings_df.unpivot([], None, "column_name", "value").where(
            "value IS NOT NULL"
        )

    all_values = union_with_labels(
        "table_name", {table: unpivot_values(df) for table, df in tables.items()}
    )
    return summarize(all_values, all_values.columns, row_count="count(*)")


def build_value_dictionary(tables: Mapping[str, DataFrame], top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent values of each column, with the column's exact distinct count."""
    group_keys = ["table_name", "column_name"]
    counts = value_counts(tables)
    top_values = top_n_per_group(
        counts, group_keys, [desc("row_count"), "value"], top_n
    )
    # Referencing row_count lets both uses of `counts` share one scan and shuffle.
    distinct_counts = summarize(
        counts, group_keys, distinct_count="count_if(row_count > 0)"
    )
    return top_values.join(distinct_counts, group_keys).select(
        *group_keys, "place", "value", "row_count", "distinct_count"
    )


def find_spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values that differ only in case or surrounding spaces, which equality filters treat as distinct."""
    variant_stats = summarize(
        value_counts(tables),
        {
            "table_name": "table_name",
            "column_name": "column_name",
            "plain_value": "lower(trim(value))",
        },
        usual_spelling="min(struct(-row_count, value)).value",
        spellings="count(*)",
        row_count="sum(row_count)",
        rows_spelled_otherwise="sum(row_count) - max(row_count)",
    )
    return variant_stats.where("spellings > 1")


def _to_comparable(column: StructField) -> str:
    """Return a comparable expression for a column, serializing nested types to JSON."""
    return (
        quoted(column.name)
        if isinstance(column.dataType, AtomicType)
        else f"to_json({quoted(column.name)})"
    )


def _as_text(expr: str, column: StructField) -> str:
    if isinstance(column.dataType, DoubleType | FloatType):
        return f"coalesce(string(try_cast({expr} AS DECIMAL(38, 2))), string({expr}))"
    return f"string({expr})"


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[str], output_columns: Sequence[str]
) -> DataFrame:
    """Run one global aggregation. Each item in ``row_exprs`` lists the literals and aggregates of one output row."""
    totals = df.selectExpr(
        f"array({', '.join(f'struct({row_expr})' for row_expr in row_exprs)}) AS entries"
    )
    return totals.selectExpr("inline(entries)").toDF(*output_columns)
