"""Job presets that pin parameters and timestamps so that reports are reproducible."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import jobs as marts
from tallyhouse.medallion import jobs as medallion
from tallyhouse.usage import jobs as usage

YEAR_END_REPORT = date(2024, 12, 30)
NEW_YEAR_LOAD = datetime(2025, 1, 2, 6)


def bronze_order_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the wholesale orders with the timestamp of the first load of 2025."""
    return medallion.bronze_order_landing(spark, sf_dir, loaded_at=NEW_YEAR_LOAD)


def region_order_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List sales for the West region."""
    return marts.region_order_lookup(spark, sf_dir, region="West")


def audit_most_viewed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most viewed dashboards as of the year-end report."""
    return usage.audit_most_viewed(spark, sf_dir, as_of=YEAR_END_REPORT)


def audit_creation_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track who created dashboards as of the year-end report."""
    return usage.audit_creation_activity(spark, sf_dir, as_of=YEAR_END_REPORT)


def audit_dashboard_viewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List a dashboard's latest views as of the year-end report."""
    return usage.audit_dashboard_viewers(spark, sf_dir, as_of=YEAR_END_REPORT)


def audit_embedded_access(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the latest uses of the embedding settings as of the year-end report."""
    return usage.audit_embedded_access(spark, sf_dir, as_of=YEAR_END_REPORT)
