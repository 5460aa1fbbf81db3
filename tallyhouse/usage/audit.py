"""Reports over audit events. Filter the log by date first so the predicate is pushed down to the scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.money import ratio, total
from tallyhouse.functions.text import literal
from tallyhouse.operators.aggregates import (
    Grouping,
    union_with_labels,
    summarize,
    summarize_groupings,
)
from tallyhouse.operators.ranking import top_n

# SQL predicates for audit actions, and expressions that extract event fields.
IS_VIEW = "action_name IN ('getDashboard', 'getPublishedDashboard')"
IS_CREATION = "action_name = 'createDashboard'"
IS_QUERY = "action_name = 'runQuery'"
USER = "user_identity.email"
DASHBOARD = "request_params['dashboard_id']"
SETTING = "request_params['settingTypeName']"


def get_most_viewed_dashboards(audit_log: DataFrame, limit: int) -> DataFrame:
    """Return the most viewed dashboards with their view and unique viewer counts."""
    dashboard_stats = summarize(
        audit_log.where(IS_VIEW),
        {"dashboard_id": DASHBOARD},
        view_count="count(*)",
        unique_viewers=f"count(DISTINCT {USER})",
    )
    return top_n(
        dashboard_stats, limit, [desc("view_count"), asc_nulls_last("dashboard_id")]
    )


def count_dashboard_creations(audit_log: DataFrame) -> DataFrame:
    """Count dashboards created per day and creator."""
    keys = {"event_date": "event_date", "creator": USER}
    return summarize(audit_log.where(IS_CREATION), keys, dashboards_created="count(*)")


def get_latest_views(audit_log: DataFrame, dashboard_id: str, limit: int) -> DataFrame:
    """Return the most recent views of a dashboard, with the viewer, action and source IP address."""
    view_events = audit_log.where(IS_VIEW).where(expr(DASHBOARD) == dashboard_id)
    latest_views = top_n(view_events, limit, [desc("event_time"), desc("event_id")])
    return latest_views.selectExpr(
        "place", "event_date", f"{USER} AS viewer", "action_name", "source_ip_address"
    )


def get_latest_setting_events(
    audit_log: DataFrame, prefix: str, limit: int
) -> DataFrame:
    """Return the most recent events of any action whose setting type starts with ``prefix`` (case-insensitive)."""
    setting_events = audit_log.where(
        expr(f"lower({SETTING})").startswith(prefix.lower())
    )
    return top_n(
        setting_events, limit, [desc("event_date"), desc("event_id")]
    ).selectExpr(
        "place",
        f"{SETTING} AS setting_type",
        "source_ip_address",
        f"{USER} AS user_email",
        "action_name",
        "event_date",
    )


def summarize_queries(audit_log: DataFrame) -> DataFrame:
    """Aggregate query runs, failures, durations and the percentage of files pruned per user."""
    query_runs = audit_log.where(IS_QUERY).selectExpr(
        f"{USER} AS user_email",
        "request_params['status'] AS status",
        *(
            f"{_parse_integer_param(key)} AS {key}"
            for key in ("duration_ms", "files_total", "files_pruned")
        ),
    )
    pruned_files_expr = total("IF(files_total IS NULL, NULL, files_pruned)", places=0)
    total_files_expr = total("IF(files_pruned IS NULL, NULL, files_total)", places=0)
    return summarize(
        query_runs,
        ["user_email"],
        run_count="count(*)",
        failed_count="count_if(status = 'Failed')",
        total_duration_ms="sum(duration_ms)",
        avg_duration_ms=ratio("sum(duration_ms)", "count(duration_ms)"),
        max_duration_ms="max(duration_ms)",
        pruned_pct=ratio(f"100 * {pruned_files_expr}", total_files_expr),
    )


def build_monitoring_datasets(audit_log: DataFrame, dashboard_limit: int) -> DataFrame:
    """Build ``dataset``, ``label`` and ``value`` rows for the four usage charts in a single scan of the log."""
    count_measure = {"value": "count(*)"}
    daily_views, dashboard_views, distinct_users, weekly_creations = (
        summarize_groupings(
            audit_log,
            [
                Grouping({"label": "event_date"}, count_measure, expr(IS_VIEW)),
                Grouping({"label": DASHBOARD}, count_measure, expr(IS_VIEW)),
                Grouping({"user": USER}, {}),
                Grouping(
                    {"label": week_start("event_date")},
                    count_measure,
                    expr(IS_CREATION),
                ),
            ],
        )
    )
    datasets = {
        "daily_views": daily_views,
        "top_dashboards": dashboard_views.orderBy(
            desc("value"), asc_nulls_last("label")
        ).limit(dashboard_limit),
        "active_users": distinct_users.selectExpr(
            "NULL AS label", "count(`user`) AS value"
        ),
        "creation_trend": weekly_creations,
    }
    charts = {
        name: df.selectExpr("string(label) AS label", "value")
        for name, df in datasets.items()
    }
    return union_with_labels("dataset", charts)


def _parse_integer_param(key: str) -> str:
    param_expr = f"request_params[{literal(key)}]"
    return rf"CASE WHEN {param_expr} RLIKE r'\A[0-9]{{1,12}}\z' THEN try_cast({param_expr} AS BIGINT) END"
