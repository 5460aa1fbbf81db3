"""Stream orders into the bronze and silver layers and the regional summary."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_start
from tallyhouse.loads.batches import append_unseen
from tallyhouse.medallion.layers import ORDER_COLUMNS, clean_orders
from tallyhouse.session import run_concurrently
from tallyhouse.sources.steps import Batch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches
from tallyhouse.views.incremental import IncrementalView
from tallyhouse.views.shop import REGIONAL_SUMMARY

log = logging.getLogger(__name__)


class SilverOrderStream:
    """Appends all raw wholesale orders to bronze, and cleaned, deduplicated orders to silver."""

    def __init__(self, warehouse: Warehouse, raw_orders: DataFrame):
        self._raw_orders = raw_orders
        self._progress = warehouse.path("silver_orders_progress")
        self.bronze = warehouse.stored("streamed_bronze_orders")
        self.silver = warehouse.stored(
            "streamed_silver_orders", partition_by=["order_month"]
        )
        self.bronze.create(raw_orders.schema)
        self.silver.create(self._cleaned(raw_orders).schema)

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if ``trigger_interval`` is set."""
        return batches.start(
            self._raw_orders,
            self.apply,
            self._progress,
            trigger_interval,
            [self.bronze, self.silver],
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write a micro-batch to bronze and silver concurrently."""

        def write_bronze() -> None:
            if not self.bronze.has_applied(batch):
                self.bronze.append(batch_df, batch)

        def write_silver() -> None:
            append_unseen(
                self.silver, self._cleaned(batch_df), list(ORDER_COLUMNS), batch
            )

        run_concurrently(batch_df.sparkSession, write_bronze, write_silver)

    def read(self) -> DataFrame:
        """Return the orders currently in the silver table."""
        return self.silver.read().select(*ORDER_COLUMNS)

    @staticmethod
    def _cleaned(raw_orders: DataFrame) -> DataFrame:
        return clean_orders(raw_orders).selectExpr(
            "*", f"{month_start('order_date')} AS order_month"
        )


class RegionalSummaryStream:
    """Incrementally aggregates new shop orders into the stored regional summary, at most once per interval."""

    def __init__(
        self,
        warehouse: Warehouse,
        history_df: DataFrame,
        at_most_every: timedelta = timedelta(hours=1),
    ):
        # Column pruning does not reach the source from inside foreachBatch, so select the required columns here.
        self._orders = history_df.select(
            *REGIONAL_SUMMARY.keys, "status", "quantity", "unit_price", "discount_pct"
        )
        self._progress = warehouse.path("regional_summary_progress")
        self._interval = at_most_every
        self.view = IncrementalView(
            warehouse.stored("streamed_regional_summary"),
            REGIONAL_SUMMARY,
            self._orders,
        )

    def start(self) -> StreamingQuery:
        """Refresh immediately and keep running, with at most one refresh at each clock-aligned interval boundary."""
        return batches.start(self._orders, self.apply, self._progress, self._interval)

    def refresh_if_due(self) -> None:
        """Process the available orders, or leave them for a later run if the last refresh was within the interval."""
        table = self.view.table
        if (
            "batch" not in table.properties
            or datetime.now(UTC) - table.published_at >= self._interval
        ):
            batches.start(self._orders, self.apply, self._progress).awaitTermination()
        else:
            log.info(
                "the regional summary is not due before %s",
                table.published_at + self._interval,
            )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Merge a micro-batch into the view, skipping empty batches."""
        if not batch_df.isEmpty():
            self.view.fold(batch_df, batch)
