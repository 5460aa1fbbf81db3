"""Jobs that ingest, clean and aggregate the raw feeds."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import on_or_after
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.medallion import layers, quality, tables
from tallyhouse.medallion.incremental import GOLD_GRAINS, IncrementalLayers
from tallyhouse.operators.aggregates import union_with_labels
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.plans.checkpoints import checkpointed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEEDS = ("raw_orders", "raw_customers", "nation", "region")

BUSINESS_KEYS = {
    "raw_orders": ["o_orderkey"],
    "order_history": ["order_id"],
    "raw_events": ["event_id"],
    "sensor_readings": ["sensor_id", "reading_timestamp"],
}


def medallion_daily_revenue(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process the raw feeds through bronze and silver into the gold daily revenue table used by dashboards."""
    feeds = read_tables(spark, sf_dir, *FEEDS)
    gold = tables.build_medallion_tables(
        warehouse or Warehouse.scratch(spark), *feeds, gold=["gold_daily_revenue"]
    )
    return cast_decimals_to_double(gold["gold_daily_revenue"])


def medallion_customer_spending(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process the raw feeds through bronze and silver into the gold table of lifetime spending per customer."""
    feeds = read_tables(spark, sf_dir, *FEEDS)
    gold = tables.build_medallion_tables(
        warehouse or Warehouse.scratch(spark), *feeds, gold=["gold_customer_spending"]
    )
    return cast_decimals_to_double(gold["gold_customer_spending"])


def medallion_incremental_load(
    spark: SparkSession,
    sf_dir: str,
    *,
    load_starts: Sequence[date] = (date(2024, 12, 1), date(2025, 1, 1)),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply any pending loads of raw orders to the medallion layers and return the union of both gold tables.

    Load 1 contains the rows ingested before the earliest date in ``load_starts``, and each date starts a new load.
    """
    raw_orders, *customer_feeds = read_tables(spark, sf_dir, *FEEDS)
    pipeline = IncrementalLayers(
        warehouse or Warehouse.scratch(spark), layers.clean_customers(*customer_feeds)
    )
    start_predicates = [
        "true",
        *(on_or_after("_ingested_at", day) for day in sorted(load_starts)),
        "false",
    ]
    for load_number, (current_predicate, next_predicate) in enumerate(
        pairwise(start_predicates), 1
    ):
        batch = raw_orders.where(f"{current_predicate} AND NOT {next_predicate}")
        if not batch.isEmpty():
            pipeline.apply(batch, load_number)
    gold = union_with_labels(
        "gold_table", {name: view.read() for name, view in pipeline.gold.items()}
    )
    leading_columns = ["gold_table", *GOLD_GRAINS.values()]
    return cast_decimals_to_double(
        gold.select(*leading_columns, *gold.drop(*leading_columns).columns)
    )


def bronze_order_landing(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_day: date = date(1995, 1, 1),
    loaded_at: datetime | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest wholesale orders into bronze as is, adding an ingestion timestamp that defaults to the current time."""
    orders = read_table(spark, sf_dir, "orders").where(
        on_or_after("o_orderdate", first_day)
    )
    return tables.save_bronze_orders(
        warehouse or Warehouse.scratch(spark), orders, loaded_at
    )


def silver_orders(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the order feed and save it with silver column names."""
    raw_orders = read_table(spark, sf_dir, "raw_orders")
    orders = tables.save_silver_orders(
        warehouse or Warehouse.scratch(spark), raw_orders
    )
    tables.report_order_versions(orders)
    return orders


def silver_customers(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich the customer feed with nation and region and save it with silver column names."""
    feeds = read_tables(spark, sf_dir, "raw_customers", "nation", "region")
    return tables.save_silver_customers(warehouse or Warehouse.scratch(spark), *feeds)


def sensor_dedup(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate sensor readings, keeping the first message for each sensor and reading timestamp.

    A resent message has a new ID and may have different values, so DISTINCT would not remove it.
    """
    raw_df = read_table(spark, sf_dir, "sensor_readings")
    warehouse = warehouse or Warehouse.scratch(spark)
    deduped_df = deduplicate_by_key(
        raw_df, BUSINESS_KEYS["sensor_readings"], ["reading_id"]
    )
    comment = "The first message for each sensor and reading time"
    raw_count, readings = run_concurrently(
        spark,
        raw_df.count,
        lambda: warehouse.save("silver_readings", deduped_df, comment),
    )
    log.info(
        "sensor_readings: %d rows before deduplication, %d after",
        raw_count,
        readings.count(),
    )
    return readings


def quality_layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row counts of the bronze, silver and gold order tables."""
    raw_orders, *customer_feeds = read_tables(spark, sf_dir, *FEEDS)
    # Silver is both counted and aggregated, so checkpoint the columns gold needs to avoid deduplicating twice.
    orders = checkpointed(
        layers.clean_orders(raw_orders).select(
            "customer_id", "order_date", "total_price"
        )
    )
    revenue = layers.daily_revenue(orders, layers.clean_customers(*customer_feeds))
    return quality.count_rows_by_layer(
        {
            ("bronze", "raw_orders"): raw_orders,
            ("silver", "orders"): orders,
            ("gold", "daily_revenue"): revenue,
        }
    )


def quality_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate rows by business key in each raw feed."""
    reports = {
        name: quality.build_duplicate_report(read_table(spark, sf_dir, name), keys)
        for name, keys in BUSINESS_KEYS.items()
    }
    return union_with_labels("table_name", reports)
