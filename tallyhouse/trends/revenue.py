"""Revenue time series and window calculations.

Sales are first aggregated to one row per region and day or week. Window functions run only on that series, so
partition size is bounded by the date range and a region with most of the sales does not skew the windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.money import total
from tallyhouse.functions.text import bucket
from tallyhouse.marts.star import REVENUE
from tallyhouse.operators.aggregates import roll_up, summarize
from tallyhouse.operators.ranking import qualify, top_n_per_group, top_n
from tallyhouse.operators.series import TimeSeries

# Bucket boundaries for the growth labels, in percent.
GROWTH_BOUNDS = (-10, 0, 10)
GROWTH_LABELS = ("Significant Decline", "Slight Decline", "Stable", "Strong Growth")

REGION_DAILY_SERIES = TimeSeries("daily_revenue", "sale_date", ["region"])
REGION_WEEKLY_SERIES = TimeSeries("weekly_revenue", "week_start", ["region"])


def daily(sales: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Aggregate ``daily_revenue`` by ``sale_date``, and by ``region`` if ``regions`` is given."""
    return _aggregate_by_period(
        sales, regions, "sale_date", "order_date", "daily_revenue"
    )


def aggregate_weekly_revenue(
    sales: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``weekly_revenue`` by ``week_start`` (Monday), and by ``region`` if ``regions`` is given."""
    return _aggregate_by_period(
        sales, regions, "week_start", week_start("order_date"), "weekly_revenue"
    )


def _aggregate_by_period(
    sales: DataFrame,
    regions: DataFrame | None,
    period_column: str,
    period_expr: str,
    value_column: str,
) -> DataFrame:
    valid_sales = sales.where("order_date IS NOT NULL AND net_revenue IS NOT NULL")
    measures = {value_column: total(REVENUE)}
    if regions is None:
        return summarize(valid_sales, {period_column: period_expr}, **measures)
    revenue_by_region_id = summarize(
        valid_sales, {period_column: period_expr, "region_id": "region_id"}, **measures
    )
    return roll_up(
        revenue_by_region_id.join(regions, "region_id"),
        {period_column: period_column, "region": "region_name"},
        value_column,
    )


def with_rolling_metrics(daily_revenue: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a seven-row rolling average and a running total to a daily series."""
    series = TimeSeries("daily_revenue", "sale_date", keys)
    return daily_revenue.selectExpr(
        "*",
        f"{series.rolling_mean(7)} AS rolling_7day_avg",
        f"{series.running_total()} AS cumulative_revenue",
    )


def compare_to_region_mean(daily_revenue: DataFrame) -> DataFrame:
    """Add the region's mean revenue over the input days and each day's difference from that mean."""
    return daily_revenue.selectExpr(
        "*",
        f"{REGION_DAILY_SERIES.mean()} AS region_avg",
        f"{REGION_DAILY_SERIES.gap_to_mean()} AS vs_average",
    )


def find_outlier_days(daily_revenue: DataFrame, factor: float, limit: int) -> DataFrame:
    """Return up to ``limit`` days above ``factor`` times their region's mean, ranked by difference from the mean."""
    outliers = qualify(
        compare_to_region_mean(daily_revenue),
        expr(REGION_DAILY_SERIES.exceeds_mean(factor)),
    )
    return top_n(
        outliers, limit, [desc("vs_average"), "sale_date", asc_nulls_last("region")]
    )


def with_weekly_growth(weekly_revenue: DataFrame) -> DataFrame:
    """Compute each region's growth from its previous week with sales, labelled by the rounded percentage."""
    growth = weekly_revenue.selectExpr(
        "week_start",
        "region",
        "round(weekly_revenue) AS weekly_revenue",
        f"round({REGION_WEEKLY_SERIES.previous()}) AS prior_week",
        f"{REGION_WEEKLY_SERIES.growth_pct()} AS wow_growth_pct",
    )
    label_expr = bucket("wow_growth_pct", GROWTH_BOUNDS, GROWTH_LABELS)
    return growth.where("wow_growth_pct IS NOT NULL").selectExpr(
        "*", f"{label_expr} AS performance"
    )


def with_prior_week(weekly_revenue: DataFrame) -> DataFrame:
    """Add the previous row's revenue to a company-wide weekly series (null for the first week)."""
    return weekly_revenue.selectExpr(
        "*",
        f"{TimeSeries('weekly_revenue', 'week_start').previous()} AS prior_week_revenue",
    )


def get_top_regions_per_week(weekly_revenue: DataFrame) -> DataFrame:
    """Return the region with the highest revenue in each week, including ties."""
    top_regions = top_n_per_group(
        weekly_revenue, ["week_start"], [desc("weekly_revenue")], keep_ties=True
    )
    return top_regions.selectExpr(
        "week_start", "region AS top_region", "round(weekly_revenue) AS revenue"
    )
