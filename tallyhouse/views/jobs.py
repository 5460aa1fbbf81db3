"""Jobs that create, read and refresh views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import month_start, on_or_after
from tallyhouse.functions.money import to_cents, total, cast_decimals_to_double
from tallyhouse.loads.batches import LOAD_COLUMN, split_last_load
from tallyhouse.loads.corrections import ORDER_KEY, OrderFeed
from tallyhouse.marts.sales_views import category_sales
from tallyhouse.operators.aggregates import union_with_labels
from tallyhouse.operators.merge import MergedTable
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.views import shop, sketched
from tallyhouse.views.incremental import CorrectableView, IncrementalView
from tallyhouse.views.materialized import (
    MaterializedView,
    refresh_views,
    find_stale_groups,
)

COMPLETED_COMMENT = "Completed shop orders with line totals and without personal data"


def view_completed_orders(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a logical view of completed orders, append the latest load, and read the view without a refresh."""
    warehouse = warehouse or Warehouse.scratch(spark)
    previous_loads, latest_load = split_last_load(
        read_table(spark, sf_dir, "order_history")
    )
    source_table = _save_shop_orders(warehouse, previous_loads)
    warehouse.save_view(
        "completed_orders", shop.completed_orders(source_table), COMPLETED_COMMENT
    )
    warehouse.insert("shop_orders", latest_load)
    return cast_decimals_to_double(warehouse.read("completed_orders"))


def view_daily_revenue_layered(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and read a daily revenue view on top of the completed orders view."""
    warehouse = warehouse or Warehouse.scratch(spark)
    [source_table] = warehouse.attach(sf_dir, "order_history")
    warehouse.save_view(
        "completed_orders", shop.completed_orders(source_table), COMPLETED_COMMENT
    )
    daily_query = shop.completed_daily_revenue(warehouse.qualified("completed_orders"))
    return cast_decimals_to_double(
        warehouse.save_view(
            "completed_daily_revenue", daily_query, "Completed shop revenue per day"
        )
    )


def view_temp_top_categories(
    spark: SparkSession, sf_dir: str, *, name: str = "top_categories"
) -> DataFrame:
    """Create and read a session-scoped temporary view of completed order revenue by category."""
    shop.category_revenue(
        read_table(spark, sf_dir, "order_history")
    ).createOrReplaceTempView(name)
    return cast_decimals_to_double(spark.table(name))


def view_clean_transactions(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_day: date = date(2024, 3, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create and read a logical view of deduplicated recent shop orders with line totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    query = shop.clean_transactions(
        *warehouse.attach(sf_dir, "order_history"), first_day
    )
    return cast_decimals_to_double(
        warehouse.save_view(
            "clean_transactions", query, "Recent shop orders, once each"
        )
    )


def mv_regional_summary(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the regional summary, append the latest load, and return the view before and after a refresh."""
    warehouse = warehouse or Warehouse.scratch(spark)
    previous_loads, latest_load = split_last_load(
        read_table(spark, sf_dir, "order_history")
    )
    view = MaterializedView(warehouse, "regional_summary")
    view.define(
        shop.regional_summary(_save_shop_orders(warehouse, previous_loads)),
        ["shop_orders"],
    )
    warehouse.insert("shop_orders", latest_load)
    stale_df = view.read()
    view.refresh()
    return cast_decimals_to_double(
        union_with_labels("stage", {"stale": stale_df, "refreshed": view.read()})
    )


def mv_refresh_dependents(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize three views, one dependent on another, append a load, and refresh those whose sources changed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    previous_loads, latest_load = split_last_load(
        read_table(spark, sf_dir, "order_history")
    )
    star_tables = warehouse.attach(sf_dir, "fact_sales", "dim_product")
    definitions = {
        "regional_summary": (
            shop.regional_summary(_save_shop_orders(warehouse, previous_loads)),
            ["shop_orders"],
        ),
        "region_totals": (
            shop.region_totals(warehouse.qualified("regional_summary")),
            ["regional_summary"],
        ),
        "category_sales": (
            category_sales(*star_tables),
            ["source_fact_sales", "source_dim_product"],
        ),
    }
    for name, definition in definitions.items():
        MaterializedView(warehouse, name).define(*definition)
    warehouse.insert("shop_orders", latest_load)
    was_refreshed = col("view_name").isin(refresh_views(warehouse)).alias("refreshed")
    views = cast_decimals_to_double(
        union_with_labels(
            "view_name", {name: warehouse.read(name) for name in definitions}
        )
    )
    return views.select(
        "view_name",
        "region",
        "product_category",
        "total_orders",
        "total_revenue",
        was_refreshed,
    )


def mv_refresh_incremental(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the daily amounts view, one pending load at a time, and return the result."""
    history = read_table(spark, sf_dir, "order_history")
    view = IncrementalView(
        (warehouse or Warehouse.scratch(spark)).stored("daily_amounts"),
        shop.DAILY_AMOUNTS,
        history,
    )
    view.catch_up(history, LOAD_COLUMN)
    return cast_decimals_to_double(view.read())


def mv_refresh_changed_rows(
    spark: SparkSession,
    sf_dir: str,
    *,
    cut_off: date = date(2024, 12, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Materialize orders per month and status as of a cutoff, then refresh the groups affected by later changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = OrderFeed(read_table(spark, sf_dir, "raw_orders"))
    orders = MergedTable(warehouse.stored("monthly_status_orders"), ORDER_KEY)
    changes, _ = run_concurrently(
        spark,
        lambda: feed.changes_since(cut_off),
        lambda: orders.replace(feed.before(cut_off)),
    )
    view = CorrectableView(
        warehouse.stored("monthly_status"),
        orders,
        keys={
            "order_month": month_start("o_orderdate"),
            "order_status": "o_orderstatus",
        },
        measures={
            "order_count": "count(*)",
            "total_revenue": total(to_cents("o_totalprice")),
            "max_price": "max(o_totalprice)",
        },
    )
    view.rebuild()
    view.apply(changes)
    return cast_decimals_to_double(view.read())


def mv_stale_groups(
    spark: SparkSession,
    sf_dir: str,
    *,
    kept_from: date = date(2023, 2, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find the groups of a materialized view that are stale after the latest load arrives and old rows expire."""
    history = read_table(spark, sf_dir, "order_history")
    previous_loads, _ = split_last_load(history)
    view = (warehouse or Warehouse.scratch(spark)).stored("daily_totals")
    view.replace(shop.daily_totals(previous_loads))
    retained_orders = history.where(
        f"order_date IS NULL OR {on_or_after('order_date', kept_from)}"
    )
    return cast_decimals_to_double(
        find_stale_groups(
            view.read(), shop.daily_totals(retained_orders), shop.DAILY_KEYS
        )
    )


def approx_unique_customers(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily customer sketches and estimate unique customers per region and month, per region and overall."""
    summary = (warehouse or Warehouse.scratch(spark)).save(
        "daily_customer_sketches",
        sketched.daily_summary(read_table(spark, sf_dir, "fact_sales")),
        "Sales and a sketch of their customers per day and region",
    )
    grains = {
        "region_month": {
            "region_id": "region_id",
            "order_month": month_start("order_date"),
        },
        "region": {"region_id": "region_id"},
        "total": {},
    }
    return sketched.unique_customers(summary, grains)


def _save_shop_orders(warehouse: Warehouse, orders: DataFrame) -> str:
    warehouse.save("shop_orders", orders, "The shop's order history as loaded")
    return warehouse.qualified("shop_orders")
