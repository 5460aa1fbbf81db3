"""Min/max statistics per file or load, and data skipping based on them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct
from pyspark.sql.types import AtomicType, VariantType

from tallyhouse.functions.selections import Selection, all_of, stats_may_match, selected
from tallyhouse.functions.text import quoted
from tallyhouse.layout.health import list_data_files
from tallyhouse.operators.aggregates import NamedExpressions, named, summarize
from tallyhouse.sources.stored import StoredTable

# A filter mapping column names to selections, combined with AND.
Conditions = Mapping[str, Selection]

DEFAULT_COLUMN_COUNT = 32


def compute_file_statistics(
    table: StoredTable,
    columns: Sequence[str] | None = None,
    folders: Iterable[str] | None = None,
) -> DataFrame:
    """Compute each data file's ``size_bytes``, ``row_count`` and per-column ``min_``, ``max_`` and ``nulls_``.

    ``columns`` defaults to the orderable atomic columns among the first 32.
    """
    folders = None if folders is None else list(folders)
    df = table.read(folders)
    if columns is None:
        columns = [
            field.name
            for field in df.schema.fields[:DEFAULT_COLUMN_COUNT]
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, VariantType)
        ]
    # Spark uses sort-based aggregation for string min/max unless a collect aggregate is also present.
    # Collecting the file's single path forces object hash aggregation, which only keeps a buffer per file.
    measures = {
        "file": "collect_set(_metadata.file_path)[0]",
        **_build_stats_measures(columns),
    }
    stats_df = summarize(
        df.select("*", "_metadata"), {"_path": "_metadata.file_path"}, **measures
    ).drop("_path")
    count_columns = ["row_count", *(f"nulls_{column}" for column in columns)]
    return (
        list_data_files(table, folders)
        .join(stats_df, "file", "left")
        .fillna(0, [quoted(name) for name in count_columns])
    )


def merge_statistics(
    stats_df: DataFrame, keys: NamedExpressions, columns: Sequence[str]
) -> DataFrame:
    """Roll up file statistics by ``keys`` into row counts and min/max values for ``columns``."""
    min_max_measures = {
        f"{stat}_{column}": f"{stat}({quoted(f'{stat}_{column}')})"
        for column in columns
        for stat in ("min", "max")
    }
    return summarize(
        stats_df.where("row_count > 0"),
        keys,
        row_count="sum(row_count)",
        **min_max_measures,
    )


def build_row_predicate(conditions: Conditions) -> Column:
    """Build a predicate that is true for table rows matching every condition."""
    return all_of(
        selected(col(quoted(column)), selection)
        for column, selection in conditions.items()
    )


def skippable(conditions: Conditions) -> Column:
    """Build a predicate on statistics that is true when none of the underlying rows can match the filter."""
    may_match = all_of(
        stats_may_match(
            *(col(quoted(f"{stat}_{column}")) for stat in ("min", "max", "nulls")),
            selection,
        )
        for column, selection in conditions.items()
    )
    return ~may_match


def build_skipping_report(
    df: DataFrame, group_column: str, filters: Mapping[str, Conditions]
) -> DataFrame:
    """For each filter and ``group_column`` value, report whether the group is skippable and how many rows match."""
    columns = list(
        dict.fromkeys(
            column for conditions in filters.values() for column in conditions
        )
    )
    match_counts = array(
        *(count_if(build_row_predicate(conditions)) for conditions in filters.values())
    )
    stats_df = df.groupBy(group_column).agg(
        match_counts.alias("_matches"),
        *map(expr, named(_build_stats_measures(columns))),
    )
    filter_results = [
        struct(
            lit(name).alias("filter_name"),
            skippable(conditions).alias("skippable"),
            col("_matches")[index].alias("matching_rows"),
        )
        for index, (name, conditions) in enumerate(filters.items())
    ]
    report_df = stats_df.select(
        group_column, "row_count", inline(array(*filter_results))
    )
    return report_df.select(
        "filter_name", group_column, "skippable", "row_count", "matching_rows"
    )


def _build_stats_measures(columns: Sequence[str]) -> dict[str, str]:
    measures = {"row_count": "count(*)"}
    for column in columns:
        quoted_column = quoted(column)
        measures[f"min_{column}"] = f"min({quoted_column})"
        measures[f"max_{column}"] = f"max({quoted_column})"
        measures[f"nulls_{column}"] = f"count_if({quoted_column} IS NULL)"
    return measures
