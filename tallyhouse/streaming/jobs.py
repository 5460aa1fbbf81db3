"""Jobs that read a source table as a file stream and stop once all available data is processed.

When rerun with the same warehouse, each job resumes from its checkpoint and reads only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.events import EventRouter
from tallyhouse.streaming.orders import RegionalSummaryStream, SilverOrderStream
from tallyhouse.streaming.usage import DashboardUsageStream

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 1 << 40


def stream_silver_orders(
    spark: SparkSession,
    sf_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream raw orders into bronze and silver, deduplicating silver no matter how late duplicates arrive."""
    raw_orders_df = stream_table(spark, sf_dir, "raw_orders", batch_bytes)
    order_stream = SilverOrderStream(
        warehouse or Warehouse.scratch(spark), raw_orders_df
    )
    order_stream.start().awaitTermination()
    return order_stream.read()


def stream_regional_summary(
    spark: SparkSession,
    sf_dir: str,
    *,
    at_most_every: timedelta = timedelta(hours=1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the stored regional summary with new orders, unless it was refreshed within ``at_most_every``."""
    history_df = stream_table(spark, sf_dir, "order_history")
    summary_stream = RegionalSummaryStream(
        warehouse or Warehouse.scratch(spark), history_df, at_most_every
    )
    summary_stream.refresh_if_due()
    return cast_decimals_to_double(summary_stream.view.read())


def stream_event_routing(
    spark: SparkSession,
    sf_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Route web events to typed tables, quarantine malformed ones, and return each event with its destination."""
    router = EventRouter(
        warehouse or Warehouse.scratch(spark),
        stream_table(spark, sf_dir, "raw_events", batch_bytes),
    )
    router.start().awaitTermination()
    payload_columns = [
        "product_name",
        "amount",
        "page",
        "duration_seconds",
        "plan",
        "trial_days",
    ]
    return router.read().select(
        "event_id", "event_timestamp", "destination", *payload_columns
    )


def stream_dashboard_usage(
    spark: SparkSession,
    sf_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally update daily views and viewers per dashboard from the audit log."""
    audit_log_df = stream_table(spark, sf_dir, "audit_log", batch_bytes)
    usage_stream = DashboardUsageStream(
        warehouse or Warehouse.scratch(spark), audit_log_df
    )
    usage_stream.start().awaitTermination()
    return usage_stream.read()
