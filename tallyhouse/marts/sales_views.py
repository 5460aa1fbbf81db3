"""Catalog views and a table function that expose the sales star schema to SQL users.

They are not materialized, so they are defined in SQL. Product-level queries pre-aggregate sales by product,
which removes key skew before the join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import to_cents, mean, percent, rounded_ratio, total
from tallyhouse.marts.star import ATTRIBUTES, COST, PROFIT, REVENUE
from tallyhouse.operators.joins import find_hot_keys, build_star_join_query
from tallyhouse.operators.ranking import build_rank_query
from tallyhouse.plans.sizes import fits_broadcast
from tallyhouse.sources.warehouse import Warehouse

DISCOUNT = to_cents("discount_pct")
MARGIN_FUNCTION = "profit_margin_by_category"
HOT_KEYS = "sales_hot_keys"


def save_hot_keys(warehouse: Warehouse, sales: str) -> DataFrame:
    """Recompute and save the skewed region, product and customer keys that the views need to salt."""
    hot_keys = find_hot_keys(warehouse.spark.table(sales), list(ATTRIBUTES))
    return warehouse.save(
        HOT_KEYS, hot_keys, "Keys of the sales that joins spread over several tasks"
    )


def save_flat_sales(
    warehouse: Warehouse, sales: str, products: str, customers: str, regions: str
) -> DataFrame:
    """Create a denormalized view of the star schema that users can query without writing joins."""
    lookups = {
        "region_id": f"SELECT region_id, region_name AS region, territory FROM {regions}",
        "product_id": f"SELECT product_id, product_name, category AS product_category, brand FROM {products}",
        "customer_id": f"SELECT customer_id, customer_name, segment AS customer_segment FROM {customers}",
    }
    query = f"""
        SELECT order_id, order_date, year(order_date) AS sale_year, quarter(order_date) AS sale_quarter,
            region, territory, product_name, product_category, brand, customer_name, customer_segment,
            channel, quantity, net_revenue, cost
        FROM ({_build_join_query(warehouse, sales, lookups)})
    """
    return warehouse.save_view(
        "flat_sales",
        query,
        "Sales with the names of their region, product and customer",
    )


def save_monthly_revenue(
    warehouse: Warehouse, sales: str, products: str, regions: str
) -> DataFrame:
    """Create a view of orders, revenue and profit by month, region and product category."""
    lookups = {
        "region_id": f"SELECT region_id, region_name AS region FROM {regions}",
        "product_id": f"SELECT product_id, category AS product_category FROM {products}",
    }
    query = f"""
        SELECT {month_start("order_date")} AS order_month, region, product_category,
            count(*) AS order_count, {total(REVENUE)} AS total_revenue, {total(PROFIT)} AS total_profit,
            {mean(REVENUE)} AS avg_order_value
        FROM ({_build_join_query(warehouse, sales, lookups)})
        GROUP BY ALL
    """
    return warehouse.save_view(
        "monthly_revenue", query, "Sales per month, region and product category"
    )


def save_region_scorecard(warehouse: Warehouse, sales: str, regions: str) -> DataFrame:
    """Create a view of distinct customers, orders, revenue, profit and average discount by region."""
    lookups = {"region_id": f"SELECT region_id, region_name, territory FROM {regions}"}
    query = f"""
        WITH totals AS (
            SELECT region_name, territory, count(DISTINCT customer_id) AS unique_customers,
                count(*) AS total_orders, {total(REVENUE)} AS total_revenue, {total(PROFIT)} AS total_profit,
                {percent(total(DISCOUNT), f"count({DISCOUNT})", 1)} AS avg_discount_pct
            FROM ({_build_join_query(warehouse, sales, lookups)})
            GROUP BY ALL
        )
        SELECT *, {rounded_ratio("total_revenue", "unique_customers")} AS revenue_per_customer FROM totals
    """
    return warehouse.save_view(
        "region_scorecard", query, "How each sales region performs"
    )


def save_top_products(warehouse: Warehouse, sales: str, products: str) -> DataFrame:
    """Create a view that ranks all sold products by revenue.

    Relisted products (same name, category and subcategory) are aggregated into one row.
    """
    totals_query = f"""
        SELECT product_name, category, subcategory, sum(lines) AS line_count, sum(revenue) AS total_revenue,
            sum(profit) AS total_profit, {_margin_pct(1)} AS profit_margin_pct
        FROM {_build_product_totals_query(sales, products)}
        GROUP BY ALL
    """
    query = build_rank_query(totals_query, "total_revenue", "revenue_rank")
    return warehouse.save_view(
        "top_products", query, "Products ranked by revenue, with profit and margin"
    )


def save_profit_margin_function(
    warehouse: Warehouse, sales: str, products: str
) -> None:
    """Register the canonical profit margin calculation as the table function ``MARGIN_FUNCTION``."""
    query = f"""
        SELECT category, double(sum(revenue)), double(sum(cost)), double({_margin_pct(2)})
        FROM {_build_product_totals_query(sales, products)}
        GROUP BY category
    """
    warehouse.save_function(
        MARGIN_FUNCTION,
        "product_category STRING, total_revenue DOUBLE, total_cost DOUBLE, profit_margin_pct DOUBLE",
        query,
        "Revenue, cost and profit margin in percent for each product category",
    )


def category_sales(sales: str, products: str) -> str:
    """Build a SQL query for order count and revenue by product category."""
    return f"""
        SELECT category AS product_category, sum(lines) AS total_orders, sum(revenue) AS total_revenue
        FROM {_build_product_totals_query(sales, products)}
        GROUP BY category
    """


def _build_join_query(
    warehouse: Warehouse, sales: str, lookups: Mapping[str, str]
) -> str:
    spark = warehouse.spark
    hot_keys_table = warehouse.qualified(HOT_KEYS)
    salted_joins = {
        key: hot_keys_table
        for key, query in lookups.items()
        if not fits_broadcast(spark.sql(query))
    }
    if salted_joins and not warehouse.stored(HOT_KEYS).exists:
        save_hot_keys(warehouse, sales)
    return build_star_join_query(sales, lookups, ["order_id"], salted_joins)


def _build_product_totals_query(sales: str, products: str) -> str:
    return f"""(
        SELECT product_id, count(*) AS lines, {total(REVENUE)} AS revenue, {total(COST)} AS cost,
            {total(PROFIT)} AS profit
        FROM {sales} GROUP BY product_id
    ) JOIN {products} USING (product_id)"""


def _margin_pct(decimal_places: int) -> str:
    return percent("sum(revenue) - sum(cost)", "sum(revenue)", decimal_places)
