"""Upsert, partition overwrite and export jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.functions.text import literal
from tallyhouse.loads import exports, restating
from tallyhouse.loads.batches import split_last_load
from tallyhouse.loads.corrections import ORDER_KEY, OrderFeed
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.merge import MergedTable
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import SEPARATORS
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse


def orders_merge_upsert(
    spark: SparkSession,
    sf_dir: str,
    *,
    cut_off: date = date(2024, 12, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write a snapshot of the orders as of ``cut_off``, then upsert the new and corrected orders ingested since.

    Conflicting records are written to a quarantine table and are not applied.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = OrderFeed(read_table(spark, sf_dir, "raw_orders"))
    orders = MergedTable(warehouse.stored("current_orders"), ORDER_KEY)
    changes, *_ = run_concurrently(
        spark,
        lambda: feed.changes_since(cut_off),
        lambda: orders.replace(feed.before(cut_off)),
        lambda: warehouse.save(
            "quarantined_orders",
            feed.conflicts(),
            "Deliveries that contradict each other",
        ),
    )
    orders.merge(changes)
    return orders.read_with_actions()


def gold_month_overwrite(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily shop revenue up to the previous load, then overwrite the months affected by the latest load."""
    history = read_table(spark, sf_dir, "order_history")
    earlier_df, latest_df = split_last_load(history)
    gold_table = (warehouse or Warehouse.scratch(spark)).stored(
        "gold_shop_revenue", partition_by=["order_month"]
    )
    gold_table.replace(restating.daily_revenue(earlier_df, write_no=1))
    restating.restate_months(gold_table, history, latest_df, write_no=2)
    return cast_decimals_to_double(gold_table.read())


def export_delimited_files(
    spark: SparkSession,
    sf_dir: str,
    *,
    table: str = "raw_customers",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export a table as CSV and TSV files, then read both exports back and return their union."""
    warehouse = warehouse or Warehouse.scratch(spark)
    df = read_table(spark, sf_dir, table)

    def round_trip(file_format: str) -> DataFrame:
        folder = VersionedFolder(spark, warehouse.path(f"{table}_{file_format}"))
        exports.export(folder, df, file_format)
        return exports.read_export(folder).selectExpr(
            f"{literal(file_format)} AS file_format", "*"
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(round_trip, file_format) for file_format in SEPARATORS)
        )
    )
