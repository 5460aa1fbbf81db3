"""Customer segmentation and order activity analysis.

Every join in this module first reduces its large side to one row per join key, so high-volume customers or
nations do not cause data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from tallyhouse.functions.dates import in_year
from tallyhouse.functions.money import to_cents, mean, total
from tallyhouse.medallion.layers import PRICE
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import cross_join_axes, semi_join, anti_join
from tallyhouse.operators.ranking import top_n

BALANCE_CENTS = to_cents("account_balance")


def get_active_customers(
    customers: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Return one row per customer with at least one order in ``year``."""
    return semi_join(
        customers, orders.where(in_year("order_date", year)), ["customer_id"]
    )


def get_inactive_customers(
    customers: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Return customers with no orders in ``year``. Unlike NOT IN, this ignores orders with a null customer ID."""
    return anti_join(
        customers, orders.where(in_year("order_date", year)), ["customer_id"]
    )


def compare_years(orders: DataFrame, *years: int) -> DataFrame:
    """Return each customer's order count and revenue per year; both are null for years with no orders.

    Equivalent to a full outer join of the yearly totals, but needs only one scan and one shuffle.
    """
    measures = {}
    for year in years:
        year_condition = in_year("order_date", year)
        measures[f"orders_{year}"] = f"sum(IF({year_condition}, 1, NULL))"
        measures[f"revenue_{year}"] = total(f"IF({year_condition}, {PRICE}, NULL)")
    in_any_year = " OR ".join(in_year("order_date", year) for year in years)
    return summarize(
        orders.where("customer_id IS NOT NULL").where(in_any_year),
        ["customer_id"],
        **measures,
    )


def count_customers_by_nation(
    nations: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return the customer count and outer join row count per nation, including nations with no customers."""
    counts = summarize(
        raw_customers, {"n_nationkey": "c_nationkey"}, customers="count(*)"
    )
    return summarize(
        counts.join(nations, "n_nationkey", "right"),
        {"nation": "n_name"},
        total_rows="sum(coalesce(customers, 1))",
        customer_count="sum(coalesce(customers, 0))",
    )


def count_customers_by_region_and_segment(
    regions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count customers for every combination of region and non-null segment, filling missing counts with zero."""
    group_keys = ["region_id", "segment"]
    counts = summarize(
        profiles.where("segment IS NOT NULL"), group_keys, customers="count(*)"
    )
    combinations = cross_join_axes(
        counts.select("segment").distinct(), regions.select("region_id", "region_name")
    )
    return combinations.join(counts, group_keys, "left").selectExpr(
        "region_id",
        "region_name",
        "segment",
        "coalesce(customers, 0) AS customer_count",
    )


def get_top_customers_by_balance(customers: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` customers by account balance."""
    return top_n(customers, count, [desc_nulls_last("account_balance"), "customer_id"])


def summarize_balances_by_segment(
    customers: DataFrame, count_threshold: int
) -> DataFrame:
    """Summarize account balances for market segments with more than ``count_threshold`` customers."""
    segments = summarize(
        customers,
        ["market_segment"],
        customer_count="count(*)",
        total_balance=total(BALANCE_CENTS),
        avg_balance=mean(BALANCE_CENTS),
        min_balance="min(account_balance)",
        max_balance="max(account_balance)",
    )
    return segments.where(col("customer_count") > count_threshold)
