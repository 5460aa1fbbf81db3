"""Wholesale mart tables, with table and column comments so that analysts can discover them in the catalog."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import month_start, on_or_after
from tallyhouse.functions.money import mean, rounded_ratio, total
from tallyhouse.medallion.layers import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRICE,
    with_geography,
)
from tallyhouse.operators.aggregates import (
    NamedExpressions,
    summarize_at_grains,
    named,
    summarize,
)
from tallyhouse.operators.joins import Lookup, star_join
from tallyhouse.sources.warehouse import Warehouse

COLUMN_COMMENTS = {
    "customer_id": "Key of the customer",
    "customer_name": "Name of the customer",
    "nation": "Nation where the customer is based",
    "region": "Region of the customer's nation",
    "account_balance": "Balance of the customer's account",
    "market_segment": "Market in which the customer trades",
    "order_id": "Key of the order",
    "order_status": "F (finished), O (open) or P (partly delivered)",
    "total_price": "Price of the whole order",
    "order_date": "When the order was placed",
    "order_priority": "How urgent the order is",
    "order_month": "First day of the month in which the orders were placed",
    "total_orders": "Orders of any status",
    "total_revenue": "Sum of the orders' prices",
    "avg_order_value": "Mean price of the orders that have one",
}

ORDER_MEASURES = {
    "total_orders": "count(*)",
    "total_revenue": total(PRICE),
    "avg_order_value": mean(PRICE),
}

ROLLUP_GRAINS = {
    "nation": {"region": "region", "nation": "nation"},
    "region": {"region": "region"},
    "total": {},
}


def rename_order_columns(orders: DataFrame) -> DataFrame:
    """Rename source order columns to their silver layer names."""
    return _rename_columns(orders, ORDER_COLUMNS)


def rename_customer_columns(customers: DataFrame) -> DataFrame:
    """Rename source customer columns to their silver layer names."""
    return _rename_columns(customers, CUSTOMER_COLUMNS)


def save_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Overwrite the ``orders`` table, including its catalog comments, and return it."""
    return _save(warehouse, "orders", rename_order_columns(orders), "Wholesale orders")


def save_customers(
    warehouse: Warehouse,
    table_name: str,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Overwrite and return a table of customers enriched with nation and optionally region, with catalog comments."""
    enriched = rename_customer_columns(with_geography(customers, nations, regions))
    return _save(
        warehouse, table_name, enriched, "Wholesale customers and where they are based"
    )


def save_revenue_by_nation(
    warehouse: Warehouse, orders: str, customers: str
) -> DataFrame:
    """Create a view of revenue by nation and market segment over the saved order and customer tables."""
    query = f"""
        WITH per_customer AS (
            SELECT customer_id, count(*) AS orders, count(total_price) AS priced, {total(PRICE)} AS revenue
            FROM {orders} GROUP BY customer_id
        )
        SELECT nation, market_segment, sum(orders) AS total_orders, sum(revenue) AS total_revenue,
            {rounded_ratio("sum(revenue)", "sum(priced)")} AS avg_order_value
        FROM per_customer JOIN {customers} USING (customer_id)
        GROUP BY ALL
    """
    return warehouse.save_view(
        "revenue_by_nation", query, "Wholesale revenue per nation and market segment"
    )


def monthly_summary(
    orders: DataFrame, customers: DataFrame, start_date: date
) -> DataFrame:
    """Aggregate orders and revenue by nation, region and month, from ``start_date`` onward.

    Both inputs must use silver column names, and ``customers`` must include nation and region.
    """
    enriched_orders = star_join(
        orders.where(on_or_after("order_date", start_date)),
        [Lookup(customers.select("customer_id", "nation", "region"), "customer_id")],
        spread_by=["order_id"],
    )
    keys = {
        "nation": "nation",
        "region": "region",
        "order_month": month_start("order_date"),
    }
    return summarize(enriched_orders, keys, **ORDER_MEASURES)


def save_monthly_summary(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Overwrite the ``sales_summary`` table, including its catalog comments, and return it."""
    return _save(
        warehouse,
        "sales_summary",
        summary,
        "Wholesale orders and revenue per nation and month",
    )


def roll_up_summary(summary: DataFrame) -> DataFrame:
    """Roll up the monthly summary to nation, region and grand totals.

    Averages are recomputed from the sums to avoid averaging averages.
    """
    sums = {
        "revenue": "sum(total_revenue)",
        "order_count": "coalesce(sum(total_orders), 0)",
    }
    rollup = summarize_at_grains(summary, ROLLUP_GRAINS, sums)
    return rollup.selectExpr(
        "*", f"{rounded_ratio('revenue', 'order_count')} AS avg_order_value"
    )


def _rename_columns(df: DataFrame, column_map: NamedExpressions) -> DataFrame:
    input_columns = set(df.columns)
    return df.selectExpr(
        *named(
            {
                alias: column
                for alias, column in column_map.items()
                if column in input_columns
            }
        )
    )


def _save(
    warehouse: Warehouse, table_name: str, df: DataFrame, comment: str
) -> DataFrame:
    return warehouse.save(
        table_name,
        df,
        comment,
        {column: COLUMN_COMMENTS[column] for column in df.columns},
    )
