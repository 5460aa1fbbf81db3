"""Run SQL from a definition file against named DataFrames or the catalog."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_PLACEHOLDER = re.compile(r"\{([A-Za-z_]\w*)\}")


def resolve_relation(
    spark: SparkSession,
    relation: str,
    dataframes: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Resolve a table name or SQL query to a DataFrame.

    A bare name is looked up in ``dataframes``, then in the catalog. In a query, ``{name}`` refers to one of
    ``dataframes`` and ``:name`` to one of ``parameters``, which Spark binds as a value after parsing the query.
    """
    relation = relation.strip()
    if re.fullmatch(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`))*", relation):
        return dataframes[relation] if relation in dataframes else spark.table(relation)
    referenced_dfs = {
        name: dataframes[name]
        for name in _PLACEHOLDER.findall(relation)
        if name in dataframes
    }
    if referenced_dfs:
        # Spark substitutes DataFrames with str.format, so all other braces must be escaped by doubling.
        relation = relation.replace("{", "{{").replace("}", "}}")
        for name in referenced_dfs:
            relation = relation.replace("{{" + name + "}}", "{" + name + "}")
    return spark.sql(relation, args=dict(parameters or {}), **referenced_dfs)
