"""Reporting queries over the sales star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from tallyhouse.functions.dates import in_quarter, quarter_label
from tallyhouse.functions.money import (
    LINE_REVENUE_SCALE,
    to_cents,
    from_units,
    line_revenue,
    percent,
    total,
)
from tallyhouse.marts.star import PROFIT, REVENUE, SalesStar
from tallyhouse.operators.aggregates import roll_up, summarize
from tallyhouse.operators.ranking import top_n


def quarter_revenue(star: SalesStar, year: int, quarter: int) -> DataFrame:
    """Aggregate a quarter's orders and revenue by region, category and segment.

    Revenue is computed from quantity, unit price and discount.
    """
    keys = {
        "region_name": "region",
        "product_category": "product_category",
        "customer_segment": "customer_segment",
    }
    sales = star.where(in_quarter("order_date", year, quarter)).flat(
        list(keys.values())
    )
    revenue = total(
        line_revenue("quantity", "unit_price", "discount_pct", "fraction"),
        LINE_REVENUE_SCALE,
    )
    return summarize(
        sales, keys, order_count="count(*)", net_revenue=f"round({revenue}, 2)"
    )


def segment_channel_margins(star: SalesStar) -> DataFrame:
    """Return order count, revenue, profit and margin by customer segment and channel."""
    totals = summarize(
        star.flat(["customer_segment"]),
        {"segment": "customer_segment", "channel": "channel"},
        order_count="count(*)",
        total_revenue=total(REVENUE),
        total_profit=total(PROFIT),
    )
    return totals.selectExpr(
        "*", f"{percent('total_profit', 'total_revenue', 2)} AS profit_margin_pct"
    )


def get_region_orders(star: SalesStar, region: str) -> DataFrame:
    """Return all sales in a region with customer, product and profit columns. ``region`` must not be None."""
    if region is None:
        raise ValueError("a region is required")
    sales = star.flat(
        [
            "region",
            "product_name",
            "product_category",
            "customer_name",
            "customer_segment",
        ]
    )
    return sales.where(col("region") == lit(region)).selectExpr(
        "order_id",
        "order_date",
        "customer_name",
        "customer_segment AS segment",
        "product_name",
        "product_category",
        "channel",
        "quantity",
        "net_revenue",
        f"{from_units(PROFIT)} AS profit",
    )


def get_top_products(
    flat_sales: DataFrame,
    segment: str,
    channel: str,
    year: int,
    quarter: int,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` product names by revenue for the given segment, channel and quarter."""
    filtered_sales = flat_sales.where(in_quarter("order_date", year, quarter)).where(
        (col("customer_segment") == segment) & (col("channel") == channel)
    )
    revenue = summarize(filtered_sales, ["product_name"], total_revenue=total(REVENUE))
    return top_n(
        revenue,
        limit,
        [desc_nulls_last("total_revenue"), asc_nulls_last("product_name")],
    )


def target_attainment(
    sales: DataFrame, regions: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compare actual revenue with each distinct target, for every region and quarter that had sales.

    Sales are aggregated to the target grain before the join, so duplicate targets cannot double-count revenue.
    """
    grain = ["region", "target_year", "target_quarter"]
    quarterly_revenue = summarize(
        sales,
        {
            "region_id": "region_id",
            "target_year": "year(order_date)",
            "target_quarter": quarter_label("order_date"),
        },
        actual_revenue=total(REVENUE),
    )
    region_names = regions.selectExpr("region_id", "region_name AS region")
    actuals = roll_up(
        quarterly_revenue.join(region_names, "region_id"), grain, "actual_revenue"
    )
    unique_targets = targets.selectExpr(
        *grain, f"{from_units(to_cents('target_revenue'))} AS target_revenue"
    ).distinct()
    return unique_targets.join(actuals, grain).selectExpr(
        "*",
        f"{percent('actual_revenue', 'target_revenue', 2)} AS pct_of_target",
        "IF(actual_revenue >= target_revenue, 'On Track', 'Below Target') AS status",
    )
