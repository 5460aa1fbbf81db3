"""Revenue and profit analysis of the shop order history. Each row's amount is quantity times unit price."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lower, trim

from tallyhouse.functions.dates import in_year
from tallyhouse.functions.money import gross_cents, rounded_ratio, total
from tallyhouse.functions.text import literal
from tallyhouse.operators.aggregates import roll_up, summarize
from tallyhouse.operators.ranking import top_n

AMOUNT_CENTS = gross_cents("quantity", "unit_price")
IS_COMPLETED = "status = 'completed'"


class CategoryMargin(NamedTuple):
    """A product category's department and typical margin percentage."""

    department: str
    percent: float


def sum_completed_revenue_by_customer(
    history: DataFrame, customers: DataFrame, year: int
) -> DataFrame:
    """Sum revenue from completed orders in ``year`` by customer name and segment."""
    completed_orders = history.where(IS_COMPLETED).where(in_year("order_date", year))
    customer_totals = summarize(
        completed_orders, ["customer_id"], total_revenue=total(AMOUNT_CENTS)
    )
    return roll_up(
        customer_totals.join(customers, "customer_id"),
        ["customer_name", "segment"],
        "total_revenue",
    )


def get_top_products(history: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` product IDs by revenue. Null product IDs are ranked as a single group."""
    revenue = summarize(history, ["product_id"], total_revenue=total(AMOUNT_CENTS))
    return top_n(
        revenue, count, [desc_nulls_last("total_revenue"), asc_nulls_last("product_id")]
    )


def sum_channel_revenue_by_category(history: DataFrame, channel: str) -> DataFrame:
    """Return a channel's order count and revenue per category, ignoring case and surrounding spaces in its name."""
    channel_orders = history.where(lower(trim("channel")) == channel.strip(" ").lower())
    return summarize(
        channel_orders,
        ["product_category"],
        order_count="count(*)",
        total_revenue=total(AMOUNT_CENTS),
    )


def estimate_profit(
    history: DataFrame, margins: Mapping[str, CategoryMargin]
) -> DataFrame:
    """Return revenue and estimated profit by region and department for the categories in ``margins``."""
    if not margins:
        raise ValueError("at least one category needs a margin")
    values_sql = ", ".join(
        f"({literal(category)}, {literal(margin.department)}, CAST({float(margin.percent)} AS DECIMAL(8, 4)))"
        for category, margin in margins.items()
    )
    margins_df = history.sparkSession.sql(
        f"VALUES {values_sql} AS margins (product_category, department, margin_pct)"
    )
    revenue = summarize(
        history.where(col("product_category").isin(*margins)),
        ["region", "product_category"],
        revenue=total(AMOUNT_CENTS),
    )
    return summarize(
        revenue.join(margins_df, "product_category"),
        ["region", "department"],
        total_revenue="sum(revenue)",
        estimated_profit=rounded_ratio("sum(revenue * margin_pct)", "100"),
    )


def measure_category_fanout(history: DataFrame, products: DataFrame) -> DataFrame:
    """Measure how joining orders to products on category, a non-unique join key, inflates counts and revenue.

    Each order would match every product in its category. Multiplying each group's totals by the category's
    product count gives the same result without materializing those pairs.
    """
    order_totals = summarize(
        history,
        ["region", "product_category"],
        orders="count(*)",
        priced=f"count({AMOUNT_CENTS})",
        revenue=total(AMOUNT_CENTS),
    )
    category_sizes = summarize(
        products, {"product_category": "category"}, products="count(*)"
    )
    return order_totals.join(category_sizes, "product_category").selectExpr(
        "region",
        "product_category",
        "orders * products AS pair_count",
        "revenue * products AS paired_revenue",
        "orders AS order_count",
        "revenue AS true_revenue",
        f"{rounded_ratio('revenue', 'priced')} AS avg_order_value",
    )
