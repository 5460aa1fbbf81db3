"""Jobs that analyze sales trends."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.functions.dates import in_period
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.trends import revenue

REGIONAL_SALES_TABLES = ("fact_sales", "dim_region")


def daily_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each region's daily revenue with a seven-day rolling average and a running total."""
    daily_revenue = revenue.daily(*read_tables(spark, sf_dir, *REGIONAL_SALES_TABLES))
    return cast_decimals_to_double(
        revenue.with_rolling_metrics(daily_revenue, ["region"])
    )


def company_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute company-wide daily revenue with rolling metrics, including sales without a known region."""
    return cast_decimals_to_double(
        revenue.with_rolling_metrics(
            revenue.daily(read_table(spark, sf_dir, "fact_sales")), []
        )
    )


def daily_vs_region_average(
    spark: SparkSession, sf_dir: str, *, first_day: date = date(2024, 1, 8)
) -> DataFrame:
    """Compare each day's revenue in one week with the region's daily average for that week."""
    sales, regions = read_tables(spark, sf_dir, *REGIONAL_SALES_TABLES)
    week_sales = sales.where(
        in_period("order_date", first_day, first_day + timedelta(weeks=1))
    )
    return cast_decimals_to_double(
        revenue.compare_to_region_mean(revenue.daily(week_sales, regions))
    )


def revenue_outlier_days(
    spark: SparkSession, sf_dir: str, *, factor: float = 1.5, count: int = 10
) -> DataFrame:
    """Find the days on which a region's revenue most exceeded its daily average."""
    daily_revenue = revenue.daily(*read_tables(spark, sf_dir, *REGIONAL_SALES_TABLES))
    return cast_decimals_to_double(
        revenue.find_outlier_days(daily_revenue, factor, count)
    )


def weekly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and label each region's week-over-week revenue growth."""
    return cast_decimals_to_double(
        revenue.with_weekly_growth(
            revenue.aggregate_weekly_revenue(
                *read_tables(spark, sf_dir, *REGIONAL_SALES_TABLES)
            )
        )
    )


def company_weekly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return company-wide weekly revenue alongside the prior week's revenue."""
    return cast_decimals_to_double(
        revenue.with_prior_week(
            revenue.aggregate_weekly_revenue(read_table(spark, sf_dir, "fact_sales"))
        )
    )


def weekly_top_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the region with the highest revenue in each week."""
    return cast_decimals_to_double(
        revenue.get_top_regions_per_week(
            revenue.aggregate_weekly_revenue(
                *read_tables(spark, sf_dir, *REGIONAL_SALES_TABLES)
            )
        )
    )


def latest_orders_per_customer(
    spark: SparkSession, sf_dir: str, *, count: int = 2
) -> DataFrame:
    """Return each customer's most recent sales, breaking same-day ties by highest order ID."""
    sales = read_table(spark, sf_dir, "fact_sales").where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    latest_orders = top_n_per_group(
        sales, ["customer_id"], [desc("order_date"), desc("order_id")], count
    )
    return latest_orders.select(
        "order_id", "customer_id", "order_date", "product_id", "channel", "net_revenue"
    )
