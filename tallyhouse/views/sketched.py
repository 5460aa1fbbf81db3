"""Approximate distinct customer counts at any grain from a compact daily summary.

Distinct counts are not additive, but their sketches are mergeable. The summary holds one bounded-size sketch
per day and region, regardless of sales volume.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.sketches import (
    estimate_distinct,
    distinct_sketch,
    merge_sketches,
)
from tallyhouse.operators.aggregates import (
    NamedExpressions,
    summarize_at_grains,
    summarize,
)


def daily_summary(sales: DataFrame) -> DataFrame:
    """Compute the sales count and a distinct-customer sketch per day and region."""
    return summarize(
        sales,
        ["order_date", "region_id"],
        orders="count(*)",
        customers=distinct_sketch("customer_id"),
    )


def unique_customers(
    summary: DataFrame, grains: Mapping[str, NamedExpressions]
) -> DataFrame:
    """Compute exact order counts and approximate distinct customers at each grain, using only the summary."""
    order_count_expr = "coalesce(sum(orders), 0)"
    approx_customers_expr = estimate_distinct(
        merge_sketches("customers"), at_most=order_count_expr
    )
    return summarize_at_grains(
        summary,
        grains,
        {"order_count": order_count_expr, "approx_customers": approx_customers_expr},
    )
