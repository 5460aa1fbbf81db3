"""Data quality reports on duplicate keys and row counts per layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.text import literal, quoted
from tallyhouse.operators.aggregates import union_by_name, summarize


def build_duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``total_rows``, ``distinct_keys`` and ``duplicate_rows``.

    Keys containing a null are excluded from ``distinct_keys``, so their rows count as duplicates.
    """
    distinct_count_expr = f"count(DISTINCT {', '.join(map(quoted, keys))})"
    counts = summarize(df, [], total_rows="count(*)", distinct_keys=distinct_count_expr)
    return counts.selectExpr("*", "total_rows - distinct_keys AS duplicate_rows")


def count_rows_by_layer(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for DataFrames keyed by (layer, table name)."""
    return union_by_name(
        [
            df.selectExpr(
                f"{literal(layer)} AS layer",
                f"{literal(name)} AS table_name",
                "count(*) AS row_count",
            )
            for (layer, name), df in tables.items()
        ]
    )
