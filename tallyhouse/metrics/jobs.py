"""Jobs that query the shared sales model by field and measure name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tallyhouse.functions.selections import Between
from tallyhouse.marts.sales_views import save_flat_sales
from tallyhouse.marts.star import STAR_TABLES
from tallyhouse.metrics.loading import (
    load_model,
    read_packaged_definition,
    sales_model,
    save_model,
)
from tallyhouse.metrics.questions import (
    TopNRequest,
    run_top_n_request,
    build_period_filter,
)
from tallyhouse.metrics.terms import Formula, Term
from tallyhouse.operators.aggregates import union_by_name, union_with_labels
from tallyhouse.sources.warehouse import Warehouse

# Output column -> measure name in the model.
MEASURES = {
    "total_revenue": "Total Revenue",
    "total_profit": "Total Profit",
    "order_count": "Order Count",
    "total_quantity": "Total Quantity",
    "avg_order_value": "Avg Order Value",
    "profit_margin": "Profit Margin",
    "avg_discount": "Avg Discount",
    "unique_customers": "Unique Customers",
}

DEFAULT_REQUESTS = (
    TopNRequest("sales", by="product type"),
    TopNRequest("REVENUE", by="customer type", filters=["direct"]),
    TopNRequest("Units Sold", by="Product"),
)


def metric_sales_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every sales measure by region and channel."""
    return sales_model(spark, sf_dir).query(
        {"region": "Region", "channel": "Channel"}, MEASURES
    )


def metric_grand_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the grand total of every sales measure, which requires none of the model's joins."""
    return sales_model(spark, sf_dir).query([], MEASURES)


def metric_any_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report non-additive measures at four grains, from region to grand total."""
    grains = {
        "region": {"territory": "Territory", "region": "Region"},
        "territory": {"territory": "Territory"},
        "segment": {"segment": "Customer Segment"},
        "total": {},
    }
    measures = _select_measures(
        "total_revenue",
        "order_count",
        "avg_order_value",
        "profit_margin",
        "avg_discount",
        "unique_customers",
    )
    return sales_model(spark, sf_dir).query_grains(grains, measures)


def metric_filtered_fields(
    spark: SparkSession,
    sf_dir: str,
    *,
    region: str = "Northeast",
    first_day: date = date(2024, 7, 1),
) -> DataFrame:
    """Report revenue and margin by category and channel, filtered on fields that are not in the output."""
    return sales_model(spark, sf_dir).query(
        {"product_category": "Product Category", "channel": "Channel"},
        {"total_revenue": "Total Revenue", "profit_margin_pct": "Booked Margin Pct"},
        where={"Region": [region], "Order Date": Between(first_day)},
    )


def metric_measure_threshold(
    spark: SparkSession, sf_dir: str, *, above: float = 50_000
) -> DataFrame:
    """Report the customer segments whose total revenue is above a threshold."""
    return sales_model(spark, sf_dir).query(
        {"customer_segment": "Customer Segment"},
        _select_measures("total_revenue", "order_count"),
        having=col("total_revenue") > above,
    )


def metric_monthly_formatted(
    spark: SparkSession, sf_dir: str, *, year: int = 2024
) -> DataFrame:
    """Report a year's revenue and margin by month and channel, with labels in the model's display formats."""
    return sales_model(spark, sf_dir).query(
        {"order_month": "Order Month", "channel": "Channel"},
        _select_measures("total_revenue", "profit_margin"),
        where={"Order Date": Between(date(year, 1, 1), date(year, 12, 31))},
        labels={
            "month_label": "order_month",
            "revenue_label": "total_revenue",
            "margin_label": "profit_margin",
        },
    )


def metric_local_composed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report by brand using a local model whose measures are derived from the shared ones."""
    derived_measures = {
        "profit_per_customer": "try_divide(MEASURE(`Total Profit`), MEASURE(`Unique Customers`))",
        "orders_per_customer": "try_divide(MEASURE(`Order Count`), MEASURE(`Unique Customers`))",
        "profit_per_order": "try_divide(MEASURE(profit_per_customer), MEASURE(orders_per_customer))",
    }
    local_model = sales_model(spark, sf_dir).extend(
        fields=[Term("brand", "product.brand")],
        measures=[Term(*definition) for definition in derived_measures.items()],
    )
    shared_measures = _select_measures(
        "total_profit", "order_count", "unique_customers"
    )
    return local_model.query(
        ["brand"], shared_measures | {name: name for name in derived_measures}
    )


def metric_b2b_size_tiers(
    spark: SparkSession, sf_dir: str, *, period: Between | None = None
) -> DataFrame:
    """Report profit and order value of business customers by quarter and order size."""
    model = sales_model(spark, sf_dir)
    tiers_df = model.query(
        {"order_quarter": "Order Quarter", "size_tier": "Order Size Tier"},
        {
            "order_count": "Order Count",
            "profit": "Total Profit",
            "avg_order_value": "Avg Order Value",
        },
        where=build_period_filter(model, period),
        filters=["B2B Orders"],
    )
    return tiers_df.withColumn("avg_order_value", F.round("avg_order_value", 2))


def metric_synonym_request(
    spark: SparkSession,
    sf_dir: str,
    *,
    requests: Sequence[TopNRequest] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Run top-N requests that reference terms by synonym or display name."""
    model = sales_model(spark, sf_dir)
    results = (run_top_n_request(model, request) for request in requests)
    return union_by_name(
        [
            df.selectExpr(f"{number} AS request_no", "*")
            for number, df in enumerate(results, 1)
        ]
    )


def metric_saved_model(
    spark: SparkSession,
    sf_dir: str,
    *,
    year: int = 2024,
    top: int = 5,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save a flat view and a named model over it, then query the model by fields and field expressions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    save_flat_sales(warehouse, *warehouse.attach(sf_dir, *STAR_TABLES))
    definition = f"source: {warehouse.qualified('flat_sales')}\n{read_packaged_definition('flat_sales')}"
    name = save_model(warehouse, "flat_sales_metrics", definition)

    month_field = {"order_month": Formula("trunc(`order_date`, 'month')")}
    revenue_desc = [desc_nulls_last("total_revenue"), asc_nulls_last("order_month")]
    requests = {
        "total": {"fields": []},
        "segment": {"fields": ["customer_segment"]},
        "monthly": {
            "fields": month_field | {"channel": "channel"},
            "where": {Formula("year(`order_date`)"): [year]},
        },
        "top_months": {"fields": month_field, "order_by": revenue_desc, "limit": top},
    }
    measures = ["total_revenue", "order_count", "avg_order_value", "total_units"]
    results = {
        label: load_model(spark, name).query(measures=measures, **kwargs)
        for label, kwargs in requests.items()
    }
    return union_with_labels("request", results).select(
        "request", "customer_segment", "order_month", "channel", *measures
    )


def metric_model_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each join of the sales model is many-to-one, and count its unmatched sales rows."""
    return sales_model(spark, sf_dir).validate()


def _select_measures(*columns: str) -> dict[str, str]:
    return {column: MEASURES[column] for column in columns}
