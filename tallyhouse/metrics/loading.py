"""Load metric models from YAML and persist their definitions in the catalog by name."""

from collections.abc import Mapping
from importlib.resources import files
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import literal
from tallyhouse.marts.star import STAR_TABLES
from tallyhouse.metrics.model import Join, MetricModel
from tallyhouse.metrics.terms import Term, TermResolutionError
from tallyhouse.sources.relations import resolve_relation
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

SECTIONS = set(
    "version comment source row_key joins columns_as_fields fields dimensions measures filters defaults".split()
)
_DEFINITION_PROPERTY = "metric_model_yaml"


def model_from_yaml(
    spark: SparkSession, yaml_text: str, frames: Mapping[str, DataFrame] | None = None
) -> MetricModel:
    """Build a model from YAML. Each ``source`` is a table, view or query; ``dimensions`` is an alias for ``fields``.

    With ``columns_as_fields: true``, every source column is also exposed as a field.
    """
    definition, frames = yaml.safe_load(yaml_text), frames or {}
    if unknown_sections := sorted(map(str, definition.keys() - SECTIONS)):
        raise ValueError(
            f"unknown sections in the metric model: {', '.join(unknown_sections)}"
        )

    def parse_terms(*sections: str) -> list[Term]:
        return [
            Term(**entry)
            for section in sections
            for entry in definition.get(section) or []
        ]

    def parse_join(entry: Mapping[Any, str]) -> Join:
        # YAML 1.1 parses an unquoted `on` as boolean true, even as a key.
        condition = entry["on"] if "on" in entry else entry[True]
        return Join(
            entry["name"], resolve_relation(spark, entry["source"], frames), condition
        )

    source_df = resolve_relation(spark, definition["source"], frames)
    column_fields = (
        MetricModel.from_table(source_df).fields
        if definition.get("columns_as_fields")
        else []
    )
    return MetricModel(
        source=source_df,
        fields=[*column_fields, *parse_terms("fields", "dimensions")],
        measures=parse_terms("measures"),
        filters=parse_terms("filters"),
        joins=[parse_join(entry) for entry in definition.get("joins") or []],
        row_key=definition.get("row_key", ()),
        defaults=definition.get("defaults", {}),
    )


def save_model(warehouse: Warehouse, name: str, yaml_text: str) -> str:
    """Validate a definition over catalog tables or views, save it to the catalog, and return its qualified name."""
    model_from_yaml(warehouse.spark, yaml_text)
    warehouse.save_view(
        name,
        f"SELECT {literal(yaml_text)} AS {_DEFINITION_PROPERTY}",
        "The definition of a metric model",
    )
    return warehouse.qualified(name)


def load_model(spark: SparkSession, name: str) -> MetricModel:
    """Load a saved model against its current source data. Works from any session that shares the catalog."""
    if not spark.catalog.tableExists(name) or spark.table(name).columns != [
        _DEFINITION_PROPERTY
    ]:
        raise TermResolutionError(f"unknown metric model {name!r}")
    return model_from_yaml(spark, spark.table(name).first()[0])


def read_packaged_definition(name: str) -> str:
    """Return the YAML text of a model packaged in ``definitions``."""
    return (
        files(__package__)
        .joinpath("definitions", f"{name}.yaml")
        .read_text(encoding="utf-8")
    )


def sales_model(spark: SparkSession, source_dir: str) -> MetricModel:
    """Build the shared model of the sales star schema from the tables in ``source_dir``."""
    tables = {name: read_table(spark, source_dir, name) for name in STAR_TABLES}
    return model_from_yaml(spark, read_packaged_definition("sales"), tables)
