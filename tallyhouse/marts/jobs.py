"""Jobs that build and query the data marts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.marts import sales_reports, sales_views, wholesale
from tallyhouse.marts.star import STAR_TABLES, SalesStar, build_date_dimension
from tallyhouse.medallion.layers import with_geography
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARY_START = date(1996, 1, 1)


def mart_date_dimension(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a date dimension covering the full calendar years spanned by the sales data."""
    date_dim = build_date_dimension(
        read_table(spark, sf_dir, "fact_sales"), "order_date"
    )
    return (warehouse or Warehouse.scratch(spark)).save(
        "dim_date", date_dim, "One row per calendar day"
    )


def mart_gold_sales(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the sales star schema as one denormalized table so that dashboards need no joins."""
    warehouse = warehouse or Warehouse.scratch(spark)
    date_dim = mart_date_dimension(spark, sf_dir, warehouse=warehouse)
    sales = warehouse.save(
        "gold_sales",
        SalesStar.read(spark, sf_dir).wide(date_dim),
        "Dated sales with their region, product, customer and profit",
        partition_by=["order_year"],
    )
    log.info("gold_sales holds %d rows", sales.count())
    return cast_decimals_to_double(sales)


def star_quarter_revenue(
    spark: SparkSession, sf_dir: str, *, year: int = 2024, quarter: int = 3
) -> DataFrame:
    """Query the star schema for a quarter's revenue by region, product category and customer segment."""
    return cast_decimals_to_double(
        sales_reports.quarter_revenue(SalesStar.read(spark, sf_dir), year, quarter)
    )


def segment_channel_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down orders, revenue, profit and margin by customer segment and sales channel."""
    return cast_decimals_to_double(
        sales_reports.segment_channel_margins(SalesStar.read(spark, sf_dir))
    )


def region_order_lookup(spark: SparkSession, sf_dir: str, *, region: str) -> DataFrame:
    """Return all sales in a region with customer, product and profit columns."""
    return cast_decimals_to_double(
        sales_reports.get_region_orders(SalesStar.read(spark, sf_dir), region)
    )


def mart_target_attainment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each region's quarterly revenue with its target."""
    tables = read_tables(spark, sf_dir, "fact_sales", "dim_region", "sales_targets")
    return cast_decimals_to_double(sales_reports.target_attainment(*tables))


def mart_monthly_revenue(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and query the view of monthly orders, revenue and profit by region and category."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = warehouse.attach(sf_dir, "fact_sales", "dim_product", "dim_region")
    return cast_decimals_to_double(sales_views.save_monthly_revenue(warehouse, *tables))


def mart_region_scorecard(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and query the scorecard view of customers, orders, revenue, profit and discount by region."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = warehouse.attach(sf_dir, "fact_sales", "dim_region")
    return cast_decimals_to_double(
        sales_views.save_region_scorecard(warehouse, *tables)
    )


def mart_top_products(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and query the view that ranks products by revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = warehouse.attach(sf_dir, "fact_sales", "dim_product")
    return cast_decimals_to_double(sales_views.save_top_products(warehouse, *tables))


def gold_view_top_products(
    spark: SparkSession,
    sf_dir: str,
    *,
    segment: str = "Enterprise",
    channel: str = "online",
    year: int = 2024,
    quarter: int = 4,
    count: int = 5,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create the denormalized sales view and query it for the top products in a segment, channel and quarter."""
    warehouse = warehouse or Warehouse.scratch(spark)
    flat_sales = sales_views.save_flat_sales(
        warehouse, *warehouse.attach(sf_dir, *STAR_TABLES)
    )
    return cast_decimals_to_double(
        sales_reports.get_top_products(
            flat_sales, segment, channel, year, quarter, count
        )
    )


def mart_hot_keys(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the hot key table that the sales views use to salt their joins, without recreating the views."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return sales_views.save_hot_keys(warehouse, *warehouse.attach(sf_dir, "fact_sales"))


def profit_margin_function(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the canonical profit margin calculation as a SQL table function and call it by name."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales_views.save_profit_margin_function(
        warehouse, *warehouse.attach(sf_dir, "fact_sales", "dim_product")
    )
    return warehouse.call(sales_views.MARGIN_FUNCTION)


def catalog_revenue_by_nation(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the customer and order tables with catalog comments, then create and query a revenue view over them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders, customers, nations = read_tables(
        spark, sf_dir, "orders", "customer", "nation"
    )
    run_concurrently(
        spark,
        lambda: wholesale.save_orders(warehouse, orders),
        lambda: wholesale.save_customers(warehouse, "customers", customers, nations),
    )
    tables = warehouse.qualified("orders"), warehouse.qualified("customers")
    return cast_decimals_to_double(wholesale.save_revenue_by_nation(warehouse, *tables))


def mart_sales_summary(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_day: date = SUMMARY_START,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save a summary of wholesale orders by nation, region and month, with catalog comments."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders, *dimensions = read_tables(
        spark, sf_dir, "orders", "customer", "nation", "region"
    )
    customers = wholesale.save_customers(warehouse, "regional_customers", *dimensions)
    summary = wholesale.monthly_summary(
        wholesale.rename_order_columns(orders), customers, first_day
    )
    return cast_decimals_to_double(wholesale.save_monthly_summary(warehouse, summary))


def sales_summary_rollup(
    spark: SparkSession, sf_dir: str, *, first_day: date = SUMMARY_START
) -> DataFrame:
    """Roll up the monthly wholesale summary to nation, region and grand totals that reconcile across levels."""
    orders, *dimensions = read_tables(
        spark, sf_dir, "orders", "customer", "nation", "region"
    )
    customers = wholesale.rename_customer_columns(with_geography(*dimensions))
    summary = wholesale.monthly_summary(
        wholesale.rename_order_columns(orders), customers, first_day
    )
    return cast_decimals_to_double(wholesale.roll_up_summary(summary))
