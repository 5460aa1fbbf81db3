"""Row-level filtering for published dashboards, using publisher ('shared') or viewer ('individual') permissions.

These are data filters, not a security boundary: anyone who can run Spark jobs can read the source tables.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tallyhouse.functions.text import literal
from tallyhouse.operators.aggregates import roll_up, summarize


def explode_grants(df: DataFrame, key: str, readers_col: str) -> DataFrame:
    """Explode an array column of readers into distinct (``key``, ``principal``) rows, dropping null principals."""
    return (
        df.select(key, explode(readers_col).alias("principal"))
        .where("principal IS NOT NULL")
        .distinct()
    )


def filter_visible_rows(
    df: DataFrame,
    grants: DataFrame,
    key: str,
    viewer: str,
    publisher: str,
    mode: Literal["shared", "individual"],
) -> DataFrame:
    """Return the rows visible to ``viewer`` under the given permission mode."""
    principal = {"shared": publisher, "individual": viewer}[mode]
    return df.join(grants.where(col("principal") == principal), key, "left_semi")


def aggregate_by_viewer(
    df: DataFrame,
    grants: DataFrame,
    key: str,
    publisher: str,
    group_keys: Sequence[str],
    **measures: str,
) -> DataFrame:
    """Compute counts and sums over visible rows, grouped by ``mode``, ``viewer`` and ``group_keys``.

    Rows are pre-aggregated by key before the join to grants to avoid duplicating them for each reader.
    """
    key_totals = summarize(df, [key, *group_keys], **measures)
    principal_totals = roll_up(
        key_totals.join(grants, key), ["principal", *group_keys], *measures
    )
    principal_expr = f"stack(2, 'shared', {literal(publisher)}, 'individual', viewer) AS (mode, principal)"
    viewers = summarize(grants, {"viewer": "principal"}).selectExpr(
        "viewer", principal_expr
    )
    return viewers.join(principal_totals, "principal").select(
        "mode", "viewer", *group_keys, *measures
    )
