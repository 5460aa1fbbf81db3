"""Daily views and unique viewers per dashboard, updated incrementally from the audit event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import week_start
from tallyhouse.loads.batches import filter_new_rows
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.sources.steps import Batch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches
from tallyhouse.usage.audit import DASHBOARD, IS_VIEW, USER
from tallyhouse.views.incremental import IncrementalAggregate, IncrementalView

GROUP = ("event_week", "event_date", "dashboard_id")
VISIT_KEYS = (*GROUP, "viewer")

USAGE_AGGREGATE = IncrementalAggregate(
    keys=GROUP,
    counts={"views": "is_view", "viewers": "NOT is_view"},
    maxima={"latest": "event_time"},
    results={
        "view_count": "views",
        "unique_viewers": "viewers",
        "last_viewed_at": "latest",
    },
)


class DashboardUsageStream:
    """Maintains exact usage metrics, regardless of how late events arrive.

    Distinct viewer counts are not additive across batches, but first visits are. A second table records the
    viewers of each dashboard per day, and each batch counts only the viewers not already in that table.
    """

    def __init__(self, warehouse: Warehouse, audit_log: DataFrame):
        self._views = audit_log.where(IS_VIEW).selectExpr(
            f"{week_start('event_date')} AS event_week",
            "event_date",
            f"{DASHBOARD} AS dashboard_id",
            f"{USER} AS viewer",
            "event_time",
            "true AS is_view",
        )
        self._progress = warehouse.path("dashboard_usage_progress")
        self.visits = warehouse.stored("dashboard_visits", partition_by=["event_week"])
        self.visits.create(self._views.select(*VISIT_KEYS).schema)
        usage_table = warehouse.stored("dashboard_usage", partition_by=["event_week"])
        self.usage = IncrementalView(usage_table, USAGE_AGGREGATE, self._views)

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        """Process the available events and stop, or keep running if ``trigger_interval`` is set."""
        return batches.start(
            self._views, self.apply, self._progress, trigger_interval, [self.visits]
        )

    def apply(self, view_events: DataFrame, batch: Batch) -> None:
        """Aggregate one micro-batch. Visits are committed last, so a replay identifies the same first visits."""
        if self.visits.has_applied(batch):
            return
        visits = view_events.where("viewer IS NOT NULL").select(*VISIT_KEYS).distinct()
        staged = self.visits.stage(filter_new_rows(self.visits, visits, VISIT_KEYS))
        first_visits = self.visits.read(staged).selectExpr("*", "false AS is_view")
        self.usage.fold(union_by_name([view_events, first_visits]), batch)
        self.visits.swap([], staged, batch)

    def read(self) -> DataFrame:
        """Return the current usage metrics."""
        return self.usage.read().drop("event_week")
