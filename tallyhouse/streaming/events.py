"""Route a mixed stream of web events to one typed table per event type."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.json_fields import parse_json_object
from tallyhouse.functions.text import literal
from tallyhouse.loads.batches import append_unseen
from tallyhouse.nested.events import PAYLOAD_SCHEMAS, build_typed_field_exprs
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.plans.checkpoints import checkpointed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.steps import Batch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches

DESTINATIONS = (*PAYLOAD_SCHEMAS, "other", "quarantine")


class EventRouter:
    """Deduplicates and stores events, with typed columns for known event types and the raw payload otherwise.

    Events whose payload is not a valid JSON object go to 'quarantine' and unknown event types go to 'other',
    so they neither fail the stream nor get dropped.
    """

    def __init__(self, warehouse: Warehouse, events_df: DataFrame):
        self._events = events_df
        self._progress = warehouse.path("event_routing_progress")
        self.tables = {
            name: warehouse.stored(f"{name}_events", partition_by=["event_week"])
            for name in DESTINATIONS
        }
        routed_df = _route_events(events_df)
        for name, table in self.tables.items():
            table.create(_select_for_destination(routed_df, name).schema)

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if ``trigger_interval`` is set."""
        return batches.start(
            self._events,
            self.apply,
            self._progress,
            trigger_interval,
            self.tables.values(),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Parse a micro-batch once and append its new events to their destination tables."""
        routed_df = checkpointed(_route_events(batch_df.dropDuplicates(["event_id"])))
        append_tasks = [
            partial(
                append_unseen,
                table,
                _select_for_destination(routed_df, name),
                ["event_id"],
                batch,
            )
            for name, table in self.tables.items()
        ]
        run_concurrently(batch_df.sparkSession, *append_tasks)

    def read(self) -> DataFrame:
        """Return all stored events with their ``destination``. Columns specific to other destinations are null."""
        return union_by_name(
            [
                table.read().withColumn("destination", lit(name))
                for name, table in self.tables.items()
            ]
        )


def _route_events(events_df: DataFrame) -> DataFrame:
    payload_keys = [key for schema in PAYLOAD_SCHEMAS.values() for key in schema]
    route_expr = f"""CASE
        WHEN parsed IS NULL THEN 'quarantine'
        WHEN event_type IN ({", ".join(map(literal, PAYLOAD_SCHEMAS))}) THEN event_type
        ELSE 'other'
    END"""
    parsed_df = events_df.selectExpr(
        "*", f"{parse_json_object('payload', payload_keys)} AS parsed"
    )
    return parsed_df.selectExpr(
        "*",
        f"{route_expr} AS destination",
        f"{week_start('event_timestamp')} AS event_week",
    )


def _select_for_destination(routed_df: DataFrame, destination: str) -> DataFrame:
    schema = PAYLOAD_SCHEMAS.get(destination)
    payload_exprs = (
        build_typed_field_exprs("parsed", schema)
        if schema
        else ["event_type", "payload"]
    )
    events_df = routed_df.where(col("destination") == destination)
    return events_df.selectExpr(
        "event_id", "event_timestamp", *payload_exprs, "event_week"
    )
