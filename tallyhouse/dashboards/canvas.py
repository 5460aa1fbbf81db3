"""Import dashboards saved in an editor's canvas format: ``pages[].layout[].widget.queries[]``.

Positions, chart styles and display names do not affect the data and are ignored.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboards.definition import Dashboard, Dataset, Filter, Page, Widget
from tallyhouse.sources.relations import resolve_relation


def import_canvas(
    spark: SparkSession, text: str, frames: Mapping[str, DataFrame] | None = None
) -> Dashboard:
    """Parse canvas JSON into a dashboard. Each filter widget becomes a page filter with the same name.

    Datasets are resolved against ``frames`` and the catalog so that Spark can distinguish measures from dimensions.
    """
    canvas = json.loads(text)
    datasets = {
        entry["name"]: Dataset(query=entry["query"]) for entry in canvas["datasets"]
    }
    empty_datasets = {
        name: resolve_relation(spark, dataset.query, frames or {}).limit(0)
        for name, dataset in datasets.items()
    }
    return Dashboard(
        datasets, [_parse_page(entry, empty_datasets) for entry in canvas["pages"]]
    )


def _parse_page(entry: dict[str, Any], empty_datasets: Mapping[str, DataFrame]) -> Page:
    widgets, filters = [], []
    for layout_item in entry.get("layout", []):
        name = layout_item["widget"]["name"]
        spec = layout_item["widget"].get("spec", {})
        queries = [
            query_entry["query"]
            for query_entry in layout_item["widget"].get("queries", [])
        ]
        if not queries:
            widgets.append(Widget(name, "text"))
        elif spec.get("widgetType", "").startswith("filter"):
            filters.append(
                Filter(
                    name,
                    {
                        query["datasetName"]: query["fields"][0]["expression"]
                        for query in queries
                    },
                )
            )
            widgets.append(
                Widget(
                    name,
                    "options",
                    queries[0]["datasetName"],
                    _formulas(queries[0]["fields"][:1]),
                )
            )
        else:
            widgets.append(
                _parse_chart(
                    name, spec, queries[0], empty_datasets[queries[0]["datasetName"]]
                )
            )
    return Page(entry["name"], widgets, filters)


def _parse_chart(
    name: str, spec: dict[str, Any], query: dict[str, Any], empty_df: DataFrame
) -> Widget:
    aggregated = not query.get("disaggregated", False)
    expressions = _formulas(query["fields"])
    if aggregated:
        # Only aggregate expressions return a row on empty input, which identifies the measures.
        measure_names = {
            field
            for field, expr in expressions.items()
            if not empty_df.selectExpr(expr).isEmpty()
        }
    else:
        measure_names = {
            encoding.get("fieldName")
            for role, encoding in spec.get("encodings", {}).items()
            if isinstance(encoding, dict)
            and (
                role == "value"
                or encoding.get("scale", {}).get("type") == "quantitative"
            )
        }
    return Widget(
        name,
        spec.get("widgetType", "table"),
        query["datasetName"],
        dimensions={
            field: expr
            for field, expr in expressions.items()
            if field not in measure_names
        },
        measures={
            field: expr for field, expr in expressions.items() if field in measure_names
        },
        aggregated=aggregated,
    )


def _formulas(fields: list[dict[str, str]]) -> dict[str, str]:
    return {field["name"]: field["expression"] for field in fields}
