"""Referential integrity and cardinality checks for declared many-to-one relationships."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import named, union_with_labels, summarize


class Relationship(NamedTuple):
    """A many-to-one relationship from ``left`` to ``right``. ``keys`` maps left join key expressions to right ones."""

    left: DataFrame
    right: DataFrame
    keys: Mapping[str, str]


def check_relationships(relationships: Mapping[str, Relationship]) -> DataFrame:
    """Return one row per relationship with counts of left rows, null-key rows, orphans and duplicate right keys.

    Both sides are counted per key in one aggregation. There is no join, so skewed or duplicate keys cause no fan-out.
    """
    return union_with_labels(
        "link",
        {
            name: _check_relationship(relationship)
            for name, relationship in relationships.items()
        },
    )


def _check_relationship(relationship: Relationship) -> DataFrame:
    key_columns = [f"key{index}" for index in range(len(relationship.keys))]
    left = relationship.left.selectExpr(
        *named(dict(zip(key_columns, relationship.keys))), "true AS is_left"
    )
    right = relationship.right.selectExpr(
        *named(dict(zip(key_columns, relationship.keys.values()))), "false AS is_left"
    )
    counts = summarize(
        left.union(right),
        key_columns,
        on_left="count_if(is_left)",
        on_right="count_if(NOT is_left)",
    )
    keys_not_null = (
        "(" + " AND ".join(f"{column} IS NOT NULL" for column in key_columns) + ")"
    )
    summary = summarize(
        counts,
        [],
        left_rows="coalesce(sum(on_left), 0)",
        null_key_rows=f"coalesce(sum(on_left) FILTER (WHERE NOT {keys_not_null}), 0)",
        orphan_rows=f"coalesce(sum(on_left) FILTER (WHERE {keys_not_null} AND on_right = 0), 0)",
        repeated_right_keys=f"count_if({keys_not_null} AND on_right > 1)",
    )
    return summary.selectExpr("*", "repeated_right_keys = 0 AS many_to_one")
