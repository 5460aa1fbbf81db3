"""View definitions over the shop's order history. ``source_table`` is a catalog table name."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.analysis.shop_orders import AMOUNT_CENTS, IS_COMPLETED
from tallyhouse.functions.dates import on_or_after
from tallyhouse.functions.money import (
    LINE_REVENUE_SCALE,
    from_units,
    line_revenue,
    round_to_cents,
    rounded_ratio,
    total,
)
from tallyhouse.operators.aggregates import summarize
from tallyhouse.views.incremental import IncrementalAggregate

DISCOUNTED_REVENUE = line_revenue("quantity", "unit_price", "discount_pct", "percent")
DAILY_KEYS = ("order_date", "region", "product_category")

# Non-completed orders contribute 0 rather than null, so a group without completed orders has zero revenue.
COMPLETED_REVENUE = f"IF({IS_COMPLETED}, {DISCOUNTED_REVENUE}, 0)"

REGIONAL_SUMMARY = IncrementalAggregate(
    keys=("region", "product_category"),
    counts={"orders": "true", "completed": IS_COMPLETED},
    sums={"earned": COMPLETED_REVENUE},
    results={
        "total_orders": "orders",
        "completed_orders": "completed",
        "total_revenue": f"round({from_units('earned', LINE_REVENUE_SCALE)}, 2)",
    },
)

DAILY_AMOUNTS = IncrementalAggregate(
    keys=DAILY_KEYS,
    counts={"orders": "true", "priced": f"{AMOUNT_CENTS} IS NOT NULL"},
    sums={"amount": AMOUNT_CENTS},
    minima={"least": AMOUNT_CENTS},
    maxima={"greatest": AMOUNT_CENTS},
    results={
        "order_count": "orders",
        "total_amount": from_units("amount"),
        "avg_amount": rounded_ratio(from_units("amount"), "priced"),
        "min_amount": from_units("least"),
        "max_amount": from_units("greatest"),
    },
)


def completed_orders(source_table: str) -> str:
    """Return SQL that selects completed orders with discounted line totals, excluding customer PII."""
    return f"""
        SELECT order_id, order_date, region, product_category, quantity, unit_price, discount_pct,
            {from_units(round_to_cents(DISCOUNTED_REVENUE))} AS line_total
        FROM {source_table} WHERE {IS_COMPLETED}
    """


def completed_daily_revenue(completed_view: str) -> str:
    """Return SQL that aggregates daily metrics from the view defined by ``completed_orders``."""
    return f"""
        SELECT {", ".join(DAILY_KEYS)}, count(*) AS order_count, sum(line_total) AS daily_revenue,
            {rounded_ratio("sum(line_total)", "count(line_total)")} AS avg_order_value
        FROM {completed_view} GROUP BY ALL
    """


def clean_transactions(source_table: str, start_date: date) -> str:
    """Return SQL that deduplicates orders, keeping each order's earliest row on or after ``start_date``.

    All selected columns act as tiebreakers, so the result is deterministic. Spark keeps one row per order in
    each task before the shuffle, so heavily duplicated orders do not cause skew.
    """
    output_columns = [
        "order_date",
        "region",
        "product_category",
        "channel",
        "unit_price",
        "quantity",
    ]
    order_by = ", ".join(f"{column} NULLS LAST" for column in output_columns)
    return f"""
        SELECT order_id, {", ".join(output_columns)}, {from_units(AMOUNT_CENTS)} AS line_total
        FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {order_by}) AS copy
            FROM {source_table} WHERE {on_or_after("order_date", start_date)}
        )
        WHERE copy = 1
    """


def regional_summary(source_table: str) -> str:
    """Return the SQL equivalent of ``REGIONAL_SUMMARY``, for a view that uses full refresh."""
    return f"""
        SELECT region, product_category, count(*) AS total_orders, count_if({IS_COMPLETED}) AS completed_orders,
            round({total(COMPLETED_REVENUE, LINE_REVENUE_SCALE)}, 2) AS total_revenue
        FROM {source_table} GROUP BY ALL
    """


def region_totals(summary_table: str) -> str:
    """Return SQL that rolls up a materialized ``regional_summary`` by region."""
    return f"""
        SELECT region, sum(total_orders) AS total_orders, sum(total_revenue) AS total_revenue
        FROM {summary_table} GROUP BY region
    """


def daily_totals(history: DataFrame) -> DataFrame:
    """Aggregate order counts and undiscounted revenue by day, region and category, across all statuses."""
    return summarize(
        history, DAILY_KEYS, orders="count(*)", revenue=total(AMOUNT_CENTS)
    )


def category_revenue(history: DataFrame) -> DataFrame:
    """Aggregate completed order counts and revenue by category, rounding the total rather than each line."""
    revenue_expr = f"round({total(DISCOUNTED_REVENUE, LINE_REVENUE_SCALE)}, 2)"
    return summarize(
        history.where(IS_COMPLETED),
        ["product_category"],
        order_count="count(*)",
        revenue=revenue_expr,
    )
