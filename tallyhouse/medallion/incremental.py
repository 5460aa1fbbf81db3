"""Incremental loading of the bronze, silver and gold layers without reprocessing earlier orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import to_cents, from_units, rounded_ratio
from tallyhouse.loads.batches import append_unseen
from tallyhouse.medallion.layers import ORDER_COLUMNS, clean_orders
from tallyhouse.operators.joins import Lookup, star_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.steps import Load
from tallyhouse.sources.stored import create_empty_df
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.views.incremental import IncrementalAggregate, IncrementalView

CUSTOMER_ATTRIBUTES = ("nation", "region", "market_segment")
GOLD_GRAINS = {"daily_revenue": "order_date", "customer_spending": "customer_id"}


class IncrementalLayers:
    """Maintains the ``loaded_bronze_orders``, ``loaded_silver_orders`` and ``loaded_<grain>`` warehouse tables."""

    def __init__(self, warehouse: Warehouse, customers: DataFrame):
        """Open the tables, creating any that do not exist. ``customers`` is the silver customer DataFrame."""
        self._customers = Lookup(
            customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id"
        )
        empty_orders = create_empty_df(warehouse.spark, SCHEMAS["raw_orders"])
        self.bronze = warehouse.stored("loaded_bronze_orders")
        self.silver = warehouse.stored(
            "loaded_silver_orders", partition_by=["order_month"]
        )
        self.bronze.create(empty_orders.schema)
        self.silver.create(_cleaned(empty_orders, 0).schema)
        source = self.silver.read([]).join(self._customers.rows, "customer_id")
        self.gold = {
            name: IncrementalView(
                warehouse.stored(f"loaded_{name}"),
                _build_revenue_aggregate(group_key),
                source,
            )
            for name, group_key in GOLD_GRAINS.items()
        }

    def apply(self, raw_orders: DataFrame, load_number: int) -> None:
        """Apply one load of raw orders to all layers.

        Each table records the load along with its rows, and gold reads the load from silver, so replays are
        idempotent and an interrupted load can be resumed. Raises ResumeError if the load's row count has changed.
        """
        spark = raw_orders.sparkSession
        load = Load(load_number, raw_orders.count())
        if not self.bronze.has_applied(load):
            self.bronze.append(raw_orders, load)
        append_unseen(
            self.silver, _cleaned(raw_orders, load_number), list(ORDER_COLUMNS), load
        )
        if stale_views := [
            view for view in self.gold.values() if not view.table.has_applied(load)
        ]:
            orders = star_join(
                self.silver.read().where(col("load") == load_number),
                [self._customers],
                ["order_id"],
            )
            run_concurrently(
                spark,
                *(lambda view=view: view.fold(orders, load) for view in stale_views),
            )


def _cleaned(df: DataFrame, load_number: int) -> DataFrame:
    return clean_orders(df).selectExpr(
        "*", f"{load_number:d} AS load", f"{month_start('order_date')} AS order_month"
    )


def _build_revenue_aggregate(group_key: str) -> IncrementalAggregate:
    return IncrementalAggregate(
        keys=(group_key, *CUSTOMER_ATTRIBUTES),
        counts={"orders": "true", "priced": "total_price IS NOT NULL"},
        sums={"revenue": to_cents("total_price")},
        maxima={"latest_load": "load"},
        results={
            "order_count": "orders",
            "total_revenue": from_units("revenue"),
            "avg_order_value": rounded_ratio(from_units("revenue"), "priced"),
            "last_load": "latest_load",
        },
    )
