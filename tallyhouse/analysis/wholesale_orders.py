"""Wholesale order volume and revenue analysis. Expects order and customer columns to be renamed already."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, rank

from tallyhouse.functions.dates import in_year, on_or_after
from tallyhouse.functions.money import line_revenue, mean, ratio, round_to_cents, total
from tallyhouse.medallion.layers import PRICE
from tallyhouse.operators.aggregates import roll_up, summarize
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.ranking import top_n_with_lookup

FINISHED_STATUS = "F"


def get_top_orders(
    orders: DataFrame, customers: DataFrame, start_date: date, count: int
) -> DataFrame:
    """Return the ``count`` highest-priced orders on or after ``start_date`` that have a matching customer."""
    top_orders = top_n_with_lookup(
        orders.where(on_or_after("order_date", start_date)).select(
            "order_id", "customer_id", "order_date", "total_price"
        ),
        Lookup(
            customers.select("customer_id", "customer_name", "market_segment"),
            "customer_id",
        ),
        count,
        [desc_nulls_last("total_price"), "order_id"],
        spread_by=["order_id"],
    )
    return top_orders.selectExpr(
        "place",
        "order_id",
        "date(order_date) AS order_date",
        "total_price",
        "customer_name",
        "market_segment",
    )


def get_top_segments(
    orders: DataFrame, customers: DataFrame, year: int, count: int
) -> DataFrame:
    """Return the top ``count`` market segments by revenue in ``year``. Ties share a rank."""
    customer_totals = summarize(
        orders.where(in_year("order_date", year)),
        ["customer_id"],
        order_count="count(*)",
        total_revenue=total(PRICE),
    )
    segments = roll_up(
        customer_totals.join(customers, "customer_id"),
        ["market_segment"],
        "order_count",
        "total_revenue",
    )
    revenue_desc = desc_nulls_last("total_revenue")
    # Limiting before ranking is safe: any row that outranks a top-N row is also in the top N.
    top_segments = segments.orderBy(
        revenue_desc, asc_nulls_last("market_segment")
    ).limit(count)
    return top_segments.withColumn(
        "revenue_rank", rank().over(Window.orderBy(revenue_desc))
    )


def summarize_open_orders(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return line count, order count and net revenue by status and priority for open or null-status orders."""
    line_amount = round_to_cents(
        line_revenue("1", "l_extendedprice", "l_discount", "fraction")
    )
    order_totals = summarize(
        line_items,
        {"order_id": "l_orderkey"},
        lines="count(*)",
        revenue=total(line_amount),
    )
    open_orders = orders.where(~col("order_status").eqNullSafe(FINISHED_STATUS))
    return summarize(
        order_totals.join(open_orders, "order_id"),
        ["order_status", "order_priority"],
        line_count="sum(lines)",
        order_count="count(*)",
        net_revenue="sum(revenue)",
    )


def compute_order_kpis(orders: DataFrame) -> DataFrame:
    """Return a single row of KPIs aggregated over all orders."""
    kpis = summarize(
        orders,
        [],
        total_orders="count(*)",
        unique_customers="count(DISTINCT customer_id)",
        total_revenue=total(PRICE),
        avg_order_value=mean(PRICE),
    )
    return kpis.selectExpr(
        "*", f"{ratio('total_orders', 'unique_customers')} AS orders_per_customer"
    )
