"""Jobs for common customer and order analytics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analysis import customers, shop_orders, wholesale_orders
from tallyhouse.analysis.shop_orders import CategoryMargin
from tallyhouse.functions.dates import in_year, on_or_after
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.marts.wholesale import rename_customer_columns, rename_order_columns
from tallyhouse.sources.tables import read_table, read_tables

CATEGORY_MARGINS = {
    "Kitchenware": CategoryMargin("Living", 32),
    "Hardware": CategoryMargin("Living", 27.5),
    "Café Supplies": CategoryMargin("Living", 41),
    "Pet Care": CategoryMargin("Living", 22),
    "Toys & Games": CategoryMargin("Leisure", 36),
    "Crafts": CategoryMargin("Leisure", 48),
    "Clothing": CategoryMargin("Leisure", 52.5),
}


def top_orders_with_customer(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_day: date = date(1995, 1, 1),
    count: int = 10
) -> DataFrame:
    """List the highest-value wholesale orders with customer details."""
    return wholesale_orders.get_top_orders(
        _orders(spark, sf_dir), _customers(spark, sf_dir), first_day, count
    )


def top_segments_of_year(
    spark: SparkSession, sf_dir: str, *, year: int = 1997, count: int = 3
) -> DataFrame:
    """Rank the top market segments by order revenue for the given year."""
    top_segments = wholesale_orders.get_top_segments(
        _orders(spark, sf_dir), _customers(spark, sf_dir), year, count
    )
    return cast_decimals_to_double(top_segments)


def open_order_line_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum line item revenue for open orders, treating an unknown status as open."""
    line_items = read_table(spark, sf_dir, "lineitem")
    return cast_decimals_to_double(
        wholesale_orders.summarize_open_orders(line_items, _orders(spark, sf_dir))
    )


def order_headline_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute wholesale dashboard KPIs: orders, customers, revenue and their ratios."""
    return cast_decimals_to_double(
        wholesale_orders.compute_order_kpis(_orders(spark, sf_dir))
    )


def customers_active_in_year(
    spark: SparkSession, sf_dir: str, *, year: int = 1997
) -> DataFrame:
    """List wholesale customers who ordered in the given year, one row per customer."""
    active = customers.get_active_customers(
        _customers(spark, sf_dir), _orders(spark, sf_dir), year
    )
    return active.select("customer_id", "customer_name", "market_segment")


def customers_inactive_in_year(
    spark: SparkSession, sf_dir: str, *, year: int = 1997
) -> DataFrame:
    """List wholesale customers with no orders in the given year."""
    inactive = customers.get_inactive_customers(
        _customers(spark, sf_dir), _orders(spark, sf_dir), year
    )
    return inactive.select("customer_id", "customer_name")


def customer_year_comparison(
    spark: SparkSession, sf_dir: str, *, first_year: int = 1996, second_year: int = 1997
) -> DataFrame:
    """Compare each customer's orders across two years, including customers who ordered in only one."""
    return cast_decimals_to_double(
        customers.compare_years(_orders(spark, sf_dir), first_year, second_year)
    )


def top_customers_by_balance(
    spark: SparkSession, sf_dir: str, *, count: int = 10
) -> DataFrame:
    """List the wholesale customers with the highest account balances."""
    return customers.get_top_customers_by_balance(_customers(spark, sf_dir), count)


def large_segment_balances(
    spark: SparkSession, sf_dir: str, *, more_than: int = 28
) -> DataFrame:
    """Summarize account balances for market segments above a customer count threshold."""
    return cast_decimals_to_double(
        customers.summarize_balances_by_segment(_customers(spark, sf_dir), more_than)
    )


def nation_customer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw customer records per nation, including nations with no customers."""
    return customers.count_customers_by_nation(
        *read_tables(spark, sf_dir, "nation", "raw_customers")
    )


def region_segment_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count retail customers for every combination of region and segment, filling missing counts with zero."""
    return customers.count_customers_by_region_and_segment(
        *read_tables(spark, sf_dir, "dim_region", "dim_customer")
    )


def completed_revenue_by_customer(
    spark: SparkSession, sf_dir: str, *, year: int = 2024
) -> DataFrame:
    """Sum revenue from completed shop orders by customer name and segment for the given year."""
    history, profiles = read_tables(spark, sf_dir, "order_history", "dim_customer")
    return cast_decimals_to_double(
        shop_orders.sum_completed_revenue_by_customer(history, profiles, year)
    )


def region_top_products(
    spark: SparkSession,
    sf_dir: str,
    *,
    region: str = "North",
    year: int = 2024,
    count: int = 10
) -> DataFrame:
    """List the top products by shop revenue for the given region and year."""
    history = read_table(spark, sf_dir, "order_history").where(
        in_year("order_date", year)
    )
    return cast_decimals_to_double(
        shop_orders.get_top_products(history.where(col("region") == region), count)
    )


def channel_category_revenue(
    spark: SparkSession, sf_dir: str, *, channel: str = "online"
) -> DataFrame:
    """Sum a channel's shop revenue by category, ignoring case and surrounding spaces in the channel name."""
    return cast_decimals_to_double(
        shop_orders.sum_channel_revenue_by_category(
            read_table(spark, sf_dir, "order_history"), channel
        )
    )


def estimated_profit_by_department(
    spark: SparkSession,
    sf_dir: str,
    *,
    margins: Mapping[str, CategoryMargin] = CATEGORY_MARGINS
) -> DataFrame:
    """Estimate shop profit by region and department using per-category margins."""
    return cast_decimals_to_double(
        shop_orders.estimate_profit(read_table(spark, sf_dir, "order_history"), margins)
    )


def category_fanout_revenue(
    spark: SparkSession,
    sf_dir: str,
    *,
    channel: str = "online",
    first_day: date = date(2024, 6, 1)
) -> DataFrame:
    """Measure how fan-out inflates counts and revenue when shop orders are joined to products on category."""
    history, products = read_tables(spark, sf_dir, "order_history", "dim_product")
    recent_orders = history.where(col("channel") == channel).where(
        on_or_after("order_date", first_day)
    )
    return cast_decimals_to_double(
        shop_orders.measure_category_fanout(recent_orders, products)
    )


def _orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rename_order_columns(read_table(spark, sf_dir, "orders"))


def _customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rename_customer_columns(read_table(spark, sf_dir, "customer"))
