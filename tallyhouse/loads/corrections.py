"""The wholesale order feed as a change log, in which each order has one current version."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import on_or_after
from tallyhouse.operators.merge import Deliveries
from tallyhouse.plans.checkpoints import checkpoint_to_parquet

ORDER_KEY = ["o_orderkey"]
INGESTED_AT_COLUMN = "_ingested_at"


class OrderFeed(Deliveries):
    """Order change records, split by ingestion time."""

    def __init__(self, raw_orders: DataFrame):
        super().__init__(raw_orders, ORDER_KEY, INGESTED_AT_COLUMN)

    def before(self, cut_off: date) -> DataFrame:
        """Return the latest version of each order ingested before ``cut_off``."""
        return self.latest(f"NOT {on_or_after(INGESTED_AT_COLUMN, cut_off)}")

    def changes_since(self, cut_off: date) -> DataFrame:
        """Return the latest version of each order ingested on or after ``cut_off``.

        The result is checkpointed because a merge reads it repeatedly.
        """
        return checkpoint_to_parquet(
            self.latest(on_or_after(INGESTED_AT_COLUMN, cut_off))
        )
