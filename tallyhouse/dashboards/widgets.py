"""Compute the data for a dashboard's widgets.

Each widget is evaluated in a fixed order: parameters, the dataset query, calculated dimensions, filters and
cross-filters, then aggregation. Charts on the same dataset share a scan, even across viewers, whenever that
cannot change their results, so adding a chart rarely adds a fact table scan.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, try_divide

from tallyhouse.dashboards.definition import (
    Dashboard,
    Dataset,
    DefinitionError,
    Dropdown,
    Page,
    Widget,
)
from tallyhouse.dashboards.state import ViewerState
from tallyhouse.functions.selections import (
    Selection,
    all_of,
    any_of,
    build_selection_predicate,
    selected,
)
from tallyhouse.functions.text import literal, quoted
from tallyhouse.metrics.formats import formatted
from tallyhouse.metrics.model import MetricModel
from tallyhouse.metrics.terms import Term
from tallyhouse.operators.aggregates import (
    Grouping,
    named,
    union_by_name,
    summarize_groupings,
)
from tallyhouse.sources.relations import resolve_relation

Sources = Mapping[str, DataFrame | MetricModel]

SORT_ORDERS = {"ascending": asc_nulls_last, "descending": desc_nulls_last}

# Extra column appended after the measures of a pie chart.
SHARE_OF_TOTAL = "share_of_total"


@dataclass(frozen=True, eq=False)
class WidgetData:
    """A widget's result for one viewer. The first ``dimensions`` columns of ``rows`` are its dimensions."""

    viewer: str
    page: str
    widget: str
    dimensions: int
    rows: DataFrame
    sort: Mapping[str, str]

    def in_order(self) -> DataFrame:
        """Return the rows sorted in the widget's display order."""
        sort_columns = [
            SORT_ORDERS[direction](quoted(column))
            for column, direction in self.sort.items()
        ]
        return self.rows.orderBy(*sort_columns) if sort_columns else self.rows


@dataclass(frozen=True, eq=False)
class _WidgetRequest:
    """A request to evaluate one widget for one viewer."""

    dashboard: Dashboard
    viewer: str
    state: ViewerState
    page: Page
    widget: Widget

    @property
    def parameters(self) -> dict[str, Any]:
        return self.state.parameters_for(self.dashboard, self.widget)

    @property
    def filters(self) -> list[tuple[str, Selection]]:
        return self.state.filters_for(self.dashboard, self.page, self.widget)

    def formulas(self, model: MetricModel) -> list[str]:
        """Return all dimension, measure and filter expressions. These determine which lookups the model joins."""
        output_exprs = [
            *self.widget.dimensions.values(),
            *self.widget.measures.values(),
        ]
        return [
            self._sql(model, expr)
            for expr in (*output_exprs, *(expr for expr, _ in self.filters))
        ]

    def grouping(self, model: MetricModel) -> Grouping:
        return Grouping(
            {
                name: self._sql(model, expr)
                for name, expr in self.widget.dimensions.items()
            },
            {
                name: self._sql(model, expr)
                for name, expr in self.widget.measures.items()
            },
            all_of(
                build_selection_predicate(self._sql(model, expr), selection)
                for expr, selection in self.filters
            ),
        )

    def source_filter(self, model: MetricModel) -> Column:
        """Build a predicate from the filters that do not require a lookup join."""
        conditions = [
            (self._sql(model, expr), selection) for expr, selection in self.filters
        ]
        return all_of(
            build_selection_predicate(*condition)
            for condition in conditions
            if not model.needs_lookup(condition[0])
        )

    def _sql(self, model: MetricModel, expr: str) -> str:
        return model.expand(self.state.with_variables(self.dashboard, expr))


def evaluate_dashboard(
    spark: SparkSession,
    dashboard: Dashboard,
    sources: Sources,
    viewers: Mapping[str, ViewerState] | None = None,
    pages: Sequence[str] | None = None,
) -> list[WidgetData]:
    """Evaluate every non-text widget on the given pages (all by default) for each viewer.

    ``sources`` holds the DataFrames and metric models that datasets reference; other tables come from the catalog.
    """
    requests_by_dataset = defaultdict(list)
    for viewer, state in (viewers or {"default": ViewerState()}).items():
        state.check(dashboard)
        for dropdown in dashboard.dropdowns:
            _validate_dropdown_choice(
                spark,
                dashboard,
                sources,
                dropdown,
                state.dropdowns.get(dropdown.name, dropdown.default),
            )
        for page in dashboard.pages if pages is None else map(dashboard.page, pages):
            for widget in page.widgets:
                if widget.type != "text":
                    request = _WidgetRequest(dashboard, viewer, state, page, widget)
                    requests_by_dataset[
                        widget.dataset, repr(sorted(request.parameters.items()))
                    ].append(request)

    results = []
    for (name, _), requests in requests_by_dataset.items():
        results += _evaluate_requests(
            _to_metric_model(
                spark, dashboard.datasets[name], sources, requests[0].parameters
            ),
            requests,
        )
    return results


def build_marks_table(results: Sequence[WidgetData]) -> DataFrame:
    """Union chart results into one long-format table.

    The columns are ``viewer``, ``page``, ``widget``, ``label``, ``series``, ``value`` and ``share``. The label is
    a chart's first dimension. The series is its second dimension, or the measure name if it has multiple
    measures. The share is populated only for pie charts.
    """
    return union_by_name([_build_widget_marks(result) for result in results])


def _validate_dropdown_choice(
    spark: SparkSession,
    dashboard: Dashboard,
    sources: Sources,
    dropdown: Dropdown,
    value: Any,
) -> None:
    if value == dropdown.default:
        return
    if isinstance(dropdown.choices, str):
        dataset = dashboard.datasets[dropdown.choices]
        choices_df = _to_metric_model(
            spark, dataset, sources, dataset.parameters
        ).source
        allowed_values = [
            row[0] for row in choices_df.where(selected(choices_df[0], [value])).take(1)
        ]
    else:
        allowed_values = dropdown.choices
    if value not in allowed_values:
        raise DefinitionError(f"dropdown {dropdown.name!r} does not offer {value!r}")


def _to_metric_model(
    spark: SparkSession,
    dataset: Dataset,
    sources: Sources,
    parameters: Mapping[str, Any],
) -> MetricModel:
    """Convert a dataset to a metric model, so that filters are always applied before measures are aggregated."""
    measures = [Term(name, expr) for name, expr in dataset.calculated_measures.items()]
    if dataset.model:
        fields = [
            Term(name, expr) for name, expr in dataset.calculated_dimensions.items()
        ]
        return sources[dataset.model].extend(fields, measures)
    df = resolve_relation(spark, dataset.query, sources, parameters)
    return MetricModel(
        df.selectExpr("*", *named(dataset.calculated_dimensions)), measures=measures
    )


def _evaluate_requests(
    model: MetricModel, requests: Sequence[_WidgetRequest]
) -> list[WidgetData]:
    exprs = [expr for request in requests for expr in request.formulas(model)]
    df = model.rows_for(
        exprs, any_of(request.source_filter(model) for request in requests)
    )
    groupings = {request: request.grouping(model) for request in requests}
    charts = [request for request in requests if request.widget.aggregated]
    aggregates_by_request = dict(
        zip(charts, summarize_groupings(df, [groupings[chart] for chart in charts]))
    )

    results = []
    for request, grouping in groupings.items():
        widget = request.widget
        if widget.aggregated:
            widget_df = aggregates_by_request[request]
        else:
            widget_df = df.where(grouping.where).selectExpr(
                *named(grouping.keys), *named(grouping.measures)
            )
        widget_key = request.viewer, request.page.name, widget.name
        results.append(
            WidgetData(
                *widget_key,
                len(grouping.keys),
                _format_widget_rows(widget_df, widget),
                widget.sort,
            )
        )
    return results


def _format_widget_rows(df: DataFrame, widget: Widget) -> DataFrame:
    if widget.type == "pie" and widget.measures:
        measure = col(quoted(next(iter(widget.measures))))
        df = df.withColumn(
            SHARE_OF_TOTAL,
            try_divide(measure.cast("double"), df.agg(F.sum(measure)).scalar()),
        )
    return df.withColumns(
        {
            name: F.expr(formatted(quoted(name), style))
            for name, style in widget.formats.items()
        }
    )


def _build_widget_marks(result: WidgetData) -> DataFrame:
    columns = [column for column in result.rows.columns if column != SHARE_OF_TOTAL]
    dimensions = columns[: result.dimensions]
    measures = columns[result.dimensions :]
    if len(dimensions) + (len(measures) > 1) > 2:
        raise ValueError(
            f"widget {result.widget!r} has more than a label and a series; read its rows instead"
        )
    label, series, *_ = [*map(quoted, dimensions), "NULL", "NULL"]
    if len(measures) > 1:
        points = [f"{literal(name)}, double({quoted(name)})" for name in measures]
    else:
        points = [
            f"string({series}), double({quoted(*measures) if measures else 'NULL'})"
        ]
    shares = [
        SHARE_OF_TOTAL if SHARE_OF_TOTAL in result.rows.columns else "double(NULL)",
        *["double(NULL)"] * len(points),
    ]
    points = [f"{point}, {share}" for point, share in zip(points, shares)]
    return result.rows.selectExpr(
        *named(
            {
                "viewer": literal(result.viewer),
                "page": literal(result.page),
                "widget": literal(result.widget),
            }
        ),
        f"string({label}) AS label",
        f"stack({len(points)}, {', '.join(points)}) AS (series, value, share)",
    )
