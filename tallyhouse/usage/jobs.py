"""Jobs that monitor dashboard and query usage. Lookback windows end at ``as_of``, which defaults to today."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import in_last_days
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.usage import audit

# Name prefix of the settings that allow dashboard embedding.
EMBEDDING_SETTINGS = "aibi"


def audit_most_viewed(
    spark: SparkSession,
    sf_dir: str,
    *,
    as_of: date | None = None,
    days: int = 30,
    count: int = 10,
) -> DataFrame:
    """Find the most viewed dashboards in the lookback window, with their unique viewer counts."""
    return audit.get_most_viewed_dashboards(
        _read_recent_audit_log(spark, sf_dir, days, as_of), count
    )


def audit_creation_activity(
    spark: SparkSession, sf_dir: str, *, as_of: date | None = None, days: int = 7
) -> DataFrame:
    """Count dashboards created per day and creator in the lookback window."""
    return audit.count_dashboard_creations(
        _read_recent_audit_log(spark, sf_dir, days, as_of)
    )


def audit_dashboard_viewers(
    spark: SparkSession,
    sf_dir: str,
    *,
    dashboard_id: str = "dash-00000001",
    as_of: date | None = None,
    days: int = 30,
    count: int = 50,
) -> DataFrame:
    """List the latest views of a dashboard, with the viewer and source IP address."""
    return audit.get_latest_views(
        _read_recent_audit_log(spark, sf_dir, days, as_of), dashboard_id, count
    )


def audit_embedded_access(
    spark: SparkSession,
    sf_dir: str,
    *,
    as_of: date | None = None,
    days: int = 30,
    count: int = 20,
) -> DataFrame:
    """List the latest events involving dashboard embedding settings, for security review."""
    return audit.get_latest_setting_events(
        _read_recent_audit_log(spark, sf_dir, days, as_of), EMBEDDING_SETTINGS, count
    )


def audit_query_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each user's query runs, failures, durations and percentage of files pruned."""
    return audit.summarize_queries(read_table(spark, sf_dir, "audit_log"))


def audit_monitoring_dashboard(
    spark: SparkSession,
    sf_dir: str,
    *,
    top: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the stored datasets of the usage dashboard: daily views, top dashboards, users and creations."""
    datasets = audit.build_monitoring_datasets(
        read_table(spark, sf_dir, "audit_log"), top
    )
    return (warehouse or Warehouse.scratch(spark)).save(
        "usage_datasets", datasets, "The charts of the usage dashboard"
    )


def _read_recent_audit_log(
    spark: SparkSession, sf_dir: str, lookback_days: int, as_of: date | None
) -> DataFrame:
    return read_table(spark, sf_dir, "audit_log").where(
        in_last_days("event_date", lookback_days, as_of)
    )
