"""Jobs that compute the sales dashboards in ``definitions``."""

from collections.abc import Mapping, Sequence
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboards import permissions, snapshots
from tallyhouse.dashboards.canvas import import_canvas
from tallyhouse.dashboards.definition import Dashboard
from tallyhouse.dashboards.sales_sources import SalesSources
from tallyhouse.dashboards.state import Mark, ViewerState
from tallyhouse.dashboards.widgets import (
    SHARE_OF_TOTAL,
    WidgetData,
    evaluate_dashboard,
    build_marks_table,
)
from tallyhouse.functions.dates import in_month
from tallyhouse.functions.money import total, cast_decimals_to_double
from tallyhouse.functions.text import literal
from tallyhouse.marts.star import REVENUE
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse

AUDIENCES = {
    "executive": ViewerState(),
    "regional": ViewerState(selections={"region": ["Northeast"]}),
}

CONTROL_STATES = {
    "default": ViewerState(),
    "selected": ViewerState(
        dropdowns={"category": "Toys & Games"},
        selections={"region": ["Northeast", "West"]},
    ),
}

CLICKS = {
    "region": Mark("overview", "by_region", {"region": "Northeast"}),
    "channel": Mark("overview", "by_channel", {"channel": None}),
}


def dashboard_sales_overview(
    spark: SparkSession, sf_dir: str, *, regions: Sequence[str] = ("Northeast", "West")
) -> DataFrame:
    """Compute all sales overview widgets for the given regions, or for all sales if the list is empty."""
    viewer = ViewerState(selections={"region": regions})
    return build_marks_table(
        _evaluate_sales_dashboard(spark, sf_dir, "sales_overview", {"viewer": viewer})
    ).select("widget", "label", "value")


def dashboard_published_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a dashboard whose widgets show pre-aggregated datasets without further aggregation."""
    return cast_decimals_to_double(
        union_by_name(
            [
                data.rows
                for data in _evaluate_sales_dashboard(spark, sf_dir, "published_sales")
            ]
        )
    )


def dashboard_retail_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the performance page: KPIs, bar charts, pie shares, multi-series line charts and a customer table."""
    charts = build_marks_table(
        _evaluate_sales_dashboard(spark, sf_dir, "retail_performance")
    )
    return charts.selectExpr(
        "widget", "label", "series", "IF(widget = 'channel_pie', share, value) AS value"
    )


def dashboard_metric_scorecard(
    spark: SparkSession,
    sf_dir: str,
    *,
    territories: Sequence[str] = ("Seaboard", "Uplands"),
) -> DataFrame:
    """Compute the metric model's ratios and distinct counts, filtering by territory before aggregation."""
    viewer = ViewerState(selections={"territory": territories})
    return build_marks_table(
        _evaluate_sales_dashboard(spark, sf_dir, "metric_scorecard", {"viewer": viewer})
    ).select("widget", "label", "value")


def dashboard_imported_canvas(
    spark: SparkSession, sf_dir: str, *, channels: Sequence[str] = ("online", "kiosk")
) -> DataFrame:
    """Import a dashboard from an editor's canvas format and compute it with its channel filter applied."""
    sources = SalesSources(spark, sf_dir)
    dashboard = import_canvas(
        spark, _read_definition_text("channel_report.canvas"), sources
    )
    viewers = {"viewer": ViewerState(selections={"channels": channels})}
    return build_marks_table(
        evaluate_dashboard(spark, dashboard, sources, viewers)
    ).select("widget", "label", "value")


def dashboard_filter_scopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a dashboard with dataset, global, page and widget filters, each applied only within its scope."""
    charts = build_marks_table(
        _evaluate_sales_dashboard(spark, sf_dir, "regional_focus")
    )
    return charts.selectExpr("page", "widget", "label AS region", "value AS revenue")


def dashboard_parameter_binding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute two widgets from one parameterized dataset that accepts a region or 'All'."""
    return union_by_name(
        [
            data.rows
            for data in _evaluate_sales_dashboard(spark, sf_dir, "category_comparison")
        ]
    )


def dashboard_parameter_control(
    spark: SparkSession,
    sf_dir: str,
    *,
    states: Mapping[str, ViewerState] = CONTROL_STATES,
) -> DataFrame:
    """Compute a bar chart with a category dropdown and a pie chart with a region filter for each viewer state."""
    widget_dfs = [
        data.rows.selectExpr(
            f"{literal(data.viewer)} AS state", f"{literal(data.widget)} AS widget", "*"
        )
        for data in _evaluate_sales_dashboard(spark, sf_dir, "category_picker", states)
    ]
    return cast_decimals_to_double(union_by_name(widget_dfs)).withColumnRenamed(
        SHARE_OF_TOTAL, "share"
    )


def dashboard_variable_switch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the territory averages chart for each field its variable can be set to."""
    choices = _definition("territory_averages").variables["averaged"]
    viewers = {
        choice: ViewerState(variables={"averaged": choice}) for choice in choices
    }
    charts = build_marks_table(
        _evaluate_sales_dashboard(spark, sf_dir, "territory_averages", viewers)
    )
    return charts.selectExpr("viewer AS choice", "label AS territory", "value")


def dashboard_cross_filter(
    spark: SparkSession, sf_dir: str, *, clicks: Mapping[str, Mark] = CLICKS
) -> DataFrame:
    """Apply each clicked mark as a cross-filter on the other widgets that share its dataset."""
    viewers = {name: ViewerState(click=mark) for name, mark in clicks.items()}
    charts = build_marks_table(
        _evaluate_sales_dashboard(spark, sf_dir, "sales_explorer", viewers)
    )
    return charts.selectExpr("viewer AS click", "widget", "label", "value AS revenue")


def dashboard_drill_through(
    spark: SparkSession,
    sf_dir: str,
    *,
    month: date = date(2024, 3, 1),
    region: str = "Northeast",
) -> DataFrame:
    """Drill through to the details page and list the sales for the given month and region."""
    mark = Mark(
        "trend", "monthly_revenue", {"month": month.replace(day=1), "region": region}
    )
    dashboard = _definition("sales_details")
    viewer = ViewerState().drilled(dashboard, mark, "details")
    sources = SalesSources(
        spark, sf_dir, only=in_month("order_date", mark.values["month"])
    )
    [details] = evaluate_dashboard(
        spark, dashboard, sources, {"viewer": viewer}, pages=["details"]
    )
    return details.rows


def dashboard_custom_calculation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average sale per territory as both a mean of regional averages and a pooled average."""
    [chart] = _evaluate_sales_dashboard(spark, sf_dir, "average_sale")
    return chart.rows


def dashboard_audience_snapshots(
    spark: SparkSession,
    sf_dir: str,
    *,
    audiences: Mapping[str, ViewerState] = AUDIENCES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write a sales digest snapshot with attachments for each audience, then read it back."""
    folder = VersionedFolder(
        spark, (warehouse or Warehouse.scratch(spark)).path("sales_digest")
    )
    snapshots.refresh_snapshot(
        folder, _definition("sales_overview"), SalesSources(spark, sf_dir), audiences
    )
    charts = build_marks_table(
        [
            data
            for audience in audiences
            for data in snapshots.read_snapshot(folder, audience)
        ]
    )
    return charts.selectExpr("viewer AS audience", "widget", "label", "value")


def dashboard_viewer_rows(
    spark: SparkSession, sf_dir: str, *, publisher: str = "publisher@corp.example"
) -> DataFrame:
    """Compute each viewer's sales per channel under both the publisher's and the viewer's data permissions."""
    sales, regions = read_tables(spark, sf_dir, "fact_sales", "dim_region")
    grants = permissions.explode_grants(regions, "region_id", "readers")
    totals = permissions.aggregate_by_viewer(
        sales,
        grants,
        "region_id",
        publisher,
        ["channel"],
        order_count="count(*)",
        total_revenue=total(REVENUE),
    )
    return cast_decimals_to_double(totals)


def _read_definition_text(name: str) -> str:
    return (
        files(__package__)
        .joinpath("definitions", f"{name}.json")
        .read_text(encoding="utf-8")
    )


def _definition(name: str) -> Dashboard:
    return Dashboard.from_json(_read_definition_text(name))


def _evaluate_sales_dashboard(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    viewers: Mapping[str, ViewerState] | None = None,
) -> list[WidgetData]:
    return evaluate_dashboard(
        spark, _definition(name), SalesSources(spark, sf_dir), viewers
    )
