"""Save the medallion layers as tables with catalog comments. Each layer reads the previous layer's saved tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.medallion import layers
from tallyhouse.medallion.quality import build_duplicate_report
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class GoldTable(NamedTuple):
    """A gold table definition: its transformation of silver orders and customers, and its catalog comments."""

    transform: Callable[[DataFrame, DataFrame], DataFrame]
    comment: str
    column_comments: Mapping[str, str]


CUSTOMER_COMMENTS = {
    "nation": "Nation where the customer is based",
    "region": "Region of the customer's nation",
    "market_segment": "Market in which the customer trades",
}

GOLD_TABLES = {
    "gold_daily_revenue": GoldTable(
        layers.daily_revenue,
        "Wholesale orders and revenue per day, nation and market segment",
        CUSTOMER_COMMENTS
        | {
            "order_date": "Day on which the orders were placed",
            "order_count": "Orders of any status",
            "total_revenue": "Sum of the orders' prices",
            "avg_order_value": "Mean price of the orders that have one",
        },
    ),
    "gold_customer_spending": GoldTable(
        layers.customer_spending,
        "Lifetime orders and spending of each wholesale customer who has ordered",
        CUSTOMER_COMMENTS
        | {
            "customer_id": "Key of the customer",
            "customer_name": "Name of the customer",
            "lifetime_orders": "Orders of any status and date",
            "lifetime_revenue": "Sum of the orders' prices",
            "avg_order_value": "Mean price of the orders that have one",
            "first_order_date": "Day of the earliest order",
            "last_order_date": "Day of the latest order",
        },
    ),
}


def save_bronze_orders(
    warehouse: Warehouse, orders: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite ``bronze_orders`` with the source rows plus an ingestion timestamp (``loaded_at`` or now)."""
    return warehouse.save(
        "bronze_orders",
        layers.add_ingestion_timestamp(orders, loaded_at),
        "Orders as their source holds them",
    )


def save_silver_orders(warehouse: Warehouse, raw_orders: DataFrame) -> DataFrame:
    """Overwrite ``silver_orders`` and return it."""
    return warehouse.save(
        "silver_orders",
        layers.clean_orders(raw_orders),
        "Wholesale orders without repeats",
    )


def save_silver_customers(
    warehouse: Warehouse,
    raw_customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Overwrite ``silver_customers`` and return it."""
    customers = layers.clean_customers(raw_customers, nations, regions)
    return warehouse.save(
        "silver_customers",
        customers,
        "Wholesale customers with nation and region names",
    )


def report_order_versions(orders: DataFrame) -> None:
    """Log the counts of silver rows and distinct order IDs. Any difference is due to corrections, not duplicates."""
    report = build_duplicate_report(orders, ["order_id"]).first()
    log.info(
        "silver_orders holds %d rows for %d order ids",
        report.total_rows,
        report.distinct_keys,
    )


def build_medallion_tables(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    gold: Sequence[str] = tuple(GOLD_TABLES),
) -> dict[str, DataFrame]:
    """Build the bronze, silver and requested gold tables in order, and return the gold tables keyed by name.

    Every table is fully overwritten, so reruns are idempotent, even after an interrupted run.
    """

    def process_orders() -> DataFrame:
        bronze = warehouse.save(
            "bronze_raw_orders",
            raw_orders,
            "The order feed as delivered, repeats included",
        )
        return save_silver_orders(warehouse, bronze)

    def process_customers() -> DataFrame:
        bronze = warehouse.save(
            "bronze_raw_customers", raw_customers, "The customer feed as delivered"
        )
        return save_silver_customers(warehouse, bronze, nations, regions)

    orders, customers = run_concurrently(
        warehouse.spark, process_orders, process_customers
    )

    def save_gold(name: str) -> DataFrame:
        spec = GOLD_TABLES[name]
        return warehouse.save(
            name, spec.transform(orders, customers), spec.comment, spec.column_comments
        )

    *gold_dfs, _ = run_concurrently(
        warehouse.spark,
        *(partial(save_gold, name) for name in gold),
        partial(report_order_versions, orders)
    )
    return dict(zip(gold, gold_dfs))
