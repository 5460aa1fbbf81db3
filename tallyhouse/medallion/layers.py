"""Bronze, silver and gold transformations for the wholesale order feed."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.money import to_cents, mean, total
from tallyhouse.operators.aggregates import named, summarize
from tallyhouse.operators.joins import Lookup, star_join

# Column mappings for the order and customer feeds, as {silver name: source column}.
ORDER_COLUMNS = {
    "order_id": "o_orderkey",
    "customer_id": "o_custkey",
    "order_status": "o_orderstatus",
    "total_price": "o_totalprice",
    "order_date": "o_orderdate",
    "order_priority": "o_orderpriority",
    "clerk": "o_clerk",
    "ship_priority": "o_shippriority",
}
CUSTOMER_COLUMNS = {
    "customer_id": "c_custkey",
    "customer_name": "c_name",
    "address": "c_address",
    "nation": "nation",
    "region": "region",
    "phone": "c_phone",
    "account_balance": "c_acctbal",
    "market_segment": "c_mktsegment",
}

PRICE = to_cents("total_price")


def add_ingestion_timestamp(
    df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add a UTC ``_ingested_at`` column set to ``loaded_at``, or to the current time by default."""
    if loaded_at is None:
        return df.withColumn(
            "_ingested_at", expr("convert_timezone('UTC', localtimestamp())")
        )
    loaded_at_utc = (
        loaded_at.replace(tzinfo=None) - loaded_at.utcoffset()
        if loaded_at.tzinfo
        else loaded_at
    )
    return df.withColumn(
        "_ingested_at", lit(loaded_at_utc.isoformat()).cast("timestamp_ntz")
    )


def select_distinct(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, then deduplicate.

    Unmapped columns are dropped first, so a different ingestion timestamp does not mask a duplicate.
    """
    return df.selectExpr(*named(column_map)).distinct()


def with_geography(
    customers: DataFrame, nations: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Replace ``c_nationkey`` with ``nation``, and add ``region`` if ``regions`` is given.

    Customers with no matching nation are dropped.
    """
    lookup_df = nations.selectExpr(
        "n_nationkey AS c_nationkey", "n_name AS nation", "n_regionkey"
    )
    enriched = star_join(customers, [Lookup(lookup_df, "c_nationkey")], ["c_custkey"])
    if regions is not None:
        lookup_df = regions.selectExpr("r_regionkey AS n_regionkey", "r_name AS region")
        enriched = star_join(
            enriched, [Lookup(lookup_df, "n_regionkey")], ["c_custkey"], "left"
        )
    return enriched.drop("c_nationkey", "n_regionkey")


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Build silver orders, removing duplicates but keeping order versions that differ in any silver column."""
    return select_distinct(raw_orders, ORDER_COLUMNS)


def clean_customers(
    raw_customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build silver customers, renaming columns and replacing the nation key with nation and region names."""
    return with_geography(raw_customers, nations, regions).selectExpr(
        *named(CUSTOMER_COLUMNS)
    )


def daily_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the gold aggregate of orders, revenue and average order value by day, nation, region and segment."""
    attributes = ["nation", "region", "market_segment"]
    enriched_orders = star_join(
        orders.select("customer_id", "order_date", "total_price"),
        [Lookup(customers.select("customer_id", *attributes), "customer_id")],
        spread_by=["order_date", "total_price"],
    )
    return summarize(
        enriched_orders,
        ["order_date", *attributes],
        order_count="count(*)",
        total_revenue=total(PRICE),
        avg_order_value=mean(PRICE),
    )


def customer_spending(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the gold aggregate of lifetime metrics for each customer with at least one order.

    Orders are pre-aggregated, so the join processes one row per customer and reuses the aggregation's shuffle.
    """
    lifetime_metrics = summarize(
        orders,
        ["customer_id"],
        lifetime_orders="count(*)",
        lifetime_revenue=total(PRICE),
        avg_order_value=mean(PRICE),
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    profiles = customers.select(
        "customer_id", "customer_name", "nation", "region", "market_segment"
    )
    return profiles.join(lifetime_metrics, "customer_id")
