"""Top-N queries expressed in business terms, with model defaults for unspecified options."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tallyhouse.functions.selections import Between
from tallyhouse.functions.text import literal
from tallyhouse.metrics.model import MetricModel
from tallyhouse.metrics.terms import resolve
from tallyhouse.operators.ranking import top_n


@dataclass(frozen=True)
class TopNRequest:
    """A measure, a grouping field and optional filters, each referenced by name, display name or synonym."""

    measure: str
    by: str
    filters: Sequence[str] = ()
    period: Between | None = None
    top: int | None = None


def build_period_filter(
    model: MetricModel, period: Between | None = None
) -> dict[str, Between]:
    """Build a query's ``where`` argument for ``period``, falling back to the model's default period."""
    default = model.defaults.get("period")
    if default is None:
        if period is not None:
            raise ValueError("the model names no field for periods")
        return {}
    return {
        default["field"]: period or Between(default.get("from"), default.get("through"))
    }


def run_top_n_request(model: MetricModel, request: TopNRequest) -> DataFrame:
    """Return the top N field values with columns ``place``, ``measure_name``, ``field_name``, ``label``, ``value``."""
    measure = resolve(request.measure, model.measures, "measure")
    field = resolve(request.by, model.fields, "field")
    aggregated_df = model.query(
        {"label": field.name},
        {"value": measure.name},
        build_period_filter(model, request.period),
        request.filters,
    )
    labeled_df = aggregated_df.selectExpr(
        f"{literal(measure.name)} AS measure_name",
        f"{literal(field.name)} AS field_name",
        "label",
        f"double(round(value, {model.defaults.get('decimal_places', 2):d})) AS value",
    )
    limit = model.defaults.get("top", 5) if request.top is None else request.top
    top_df = top_n(
        labeled_df, limit, [desc_nulls_last("value"), asc_nulls_last("label")]
    )
    return top_df.withColumn("label", col("label").cast("string"))
