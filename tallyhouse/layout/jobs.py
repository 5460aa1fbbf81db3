"""Jobs that append the order history one load at a time and then maintain its file layout."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.shop_orders import AMOUNT_CENTS
from tallyhouse.functions.dates import month_start, on_or_after
from tallyhouse.functions.money import total, cast_decimals_to_double
from tallyhouse.functions.selections import Between
from tallyhouse.functions.text import literal
from tallyhouse.layout import statistics
from tallyhouse.layout.clustering import cluster, clustering_columns, set_clustering
from tallyhouse.layout.compaction import compact
from tallyhouse.layout.health import (
    TARGET_FILE_BYTES,
    list_data_files,
    summarize_file_health,
)
from tallyhouse.loads.batches import LOAD_COLUMN, append_loads, split_last_load
from tallyhouse.operators.aggregates import union_by_name, summarize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECENT_FILTER = {"order_date": Between(date(2024, 10, 1))}
NORTH_FILTER = {"region": ["North"]}
DASHBOARD_FILTERS = {
    "none": {},
    "recent": RECENT_FILTER,
    "north": NORTH_FILTER,
    "recent_north": RECENT_FILTER | NORTH_FILTER,
}


def layout_file_health(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report whether repeated appends have left the table with small files that need compaction."""
    table = _build_appended_history(spark, sf_dir, warehouse, "order_history")
    return summarize_file_health(table).selectExpr(
        "'order_history' AS table_name",
        f"{len(table.loads)}L AS append_count",
        f"{table.read().count()}L AS row_count",
        "*",
    )


def layout_compact(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_day: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compact the table twice, reporting metrics at each stage to show the same rows in fewer files.

    If ``first_day`` is given, only loads containing an order on or after that date are rewritten.
    """
    table = _build_appended_history(spark, sf_dir, warehouse, "compacted_history")

    def compute_metrics(stage: str) -> DataFrame:
        return (
            table.read()
            .selectExpr(
                f"{literal(stage)} AS stage",
                "count(*) AS row_count",
                "count(DISTINCT order_id) AS distinct_orders",
                "sum(quantity) AS total_quantity",
            )
            .withColumn(
                "num_files", list_data_files(table).selectExpr("count(*)").scalar()
            )
        )

    stage_metrics = [compute_metrics("before")]
    for stage in ("after", "again"):
        compact(table, first_day and on_or_after("order_date", first_day), target_bytes)
        stage_metrics.append(compute_metrics(stage))
    return union_by_name(stage_metrics)


def layout_cluster(
    spark: SparkSession,
    sf_dir: str,
    *,
    columns: Sequence[str] = ("order_date", "region"),
    target_bytes: int = TARGET_FILE_BYTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Cluster the table, by date and region by default, and compute monthly revenue from it."""
    table = _build_appended_history(spark, sf_dir, warehouse, "clustered_history")
    _log_layout(table, "before")
    set_clustering(table, columns)
    cluster(table, target_bytes)
    _log_layout(table, "after")
    return _compute_monthly_revenue(table.read())


def layout_cluster_incremental(
    spark: SparkSession,
    sf_dir: str,
    *,
    columns: Sequence[str] = ("order_date", "region"),
    later_columns: Sequence[str] = ("product_category", "order_date"),
    target_bytes: int = TARGET_FILE_BYTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run incremental clustering after the initial loads, a new load, no new data and a clustering column change.

    Return one row per run with counts of rewritten and retained files, plus totals showing that no rows were lost.
    """
    initial_loads_df, latest_load_df = split_last_load(
        read_table(spark, sf_dir, "order_history")
    )
    table = (warehouse or Warehouse.scratch(spark)).stored("maintained_history")
    run_metrics = []

    def run_clustering(trigger: str, cluster_by: Sequence[str]) -> None:
        set_clustering(table, cluster_by)
        files_before = list_data_files(table).count()
        result = cluster(table, target_bytes)
        run_metrics.append(
            table.read().selectExpr(
                f"{len(run_metrics) + 1} AS run_no",
                f"{literal(trigger)} AS trigger",
                f"{literal(', '.join(cluster_by))} AS clustering_columns",
                f"{result.files_removed}L AS files_rewritten",
                f"{files_before - result.files_removed}L AS files_kept",
                f"{result.files_added}L AS files_written",
                "count(*) AS row_count",
                f"{total(AMOUNT_CENTS)} AS total_revenue",
            )
        )

    append_loads(table, initial_loads_df)
    run_clustering("first loads", columns)
    append_loads(table, latest_load_df)
    run_clustering("new load", columns)
    run_clustering("nothing new", columns)
    run_clustering("columns changed", later_columns)
    return cast_decimals_to_double(union_by_name(run_metrics))


def layout_file_stats(
    spark: SparkSession,
    sf_dir: str,
    *,
    columns: Sequence[str] = ("order_date", "region", "unit_price"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save per-file min/max statistics for the filter columns and return them aggregated by load."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = _build_appended_history(spark, sf_dir, warehouse, "order_history")
    file_stats_df = statistics.compute_file_statistics(table, [*columns, LOAD_COLUMN])
    saved_df = warehouse.save(
        "order_history_file_stats",
        file_stats_df,
        "Least and greatest values in each file",
    )
    return statistics.merge_statistics(
        saved_df, {LOAD_COLUMN: f"min_{LOAD_COLUMN}"}, columns
    )


def layout_skipping_report(
    spark: SparkSession,
    sf_dir: str,
    *,
    filters: Mapping[str, statistics.Conditions] = DASHBOARD_FILTERS,
) -> DataFrame:
    """Report which loads each dashboard filter could skip using only min/max statistics."""
    return statistics.build_skipping_report(
        read_table(spark, sf_dir, "order_history"), LOAD_COLUMN, filters
    )


def layout_skipping_revenue(
    spark: SparkSession,
    sf_dir: str,
    *,
    conditions: statistics.Conditions = RECENT_FILTER,
) -> DataFrame:
    """Compute monthly revenue with a pushed-down filter, so the scan can skip row groups using Parquet statistics."""
    return _compute_monthly_revenue(
        read_table(spark, sf_dir, "order_history").where(
            statistics.build_row_predicate(conditions)
        )
    )


def _build_appended_history(
    spark: SparkSession, sf_dir: str, warehouse: Warehouse | None, name: str
) -> StoredTable:
    table = (warehouse or Warehouse.scratch(spark)).stored(name)
    append_loads(table, read_table(spark, sf_dir, "order_history"))
    return table


def _compute_monthly_revenue(history_df: DataFrame) -> DataFrame:
    keys = {"order_month": month_start("order_date"), "region": "region"}
    return cast_decimals_to_double(
        summarize(
            history_df, keys, row_count="count(*)", total_revenue=total(AMOUNT_CENTS)
        )
    )


def _log_layout(table: StoredTable, stage: str) -> None:
    health = summarize_file_health(table).first()
    columns = clustering_columns(table)
    log.info(
        "%s: %d files, %d bytes, clustered by %s",
        stage,
        health.num_files,
        health.size_bytes,
        columns,
    )
