"""Exact, alias and fuzzy matching of user search terms to stored column values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.text import literal
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.fuzzy import edit_distance_join
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.plans.checkpoints import checkpointed


def match_terms(
    terms: DataFrame,
    values: DataFrame,
    aliases: Mapping[str, str],
    max_distance: int = 2,
) -> DataFrame:
    """Join each ``term`` to its best match in ``values``, which has ``column_name`` and ``value`` columns.

    Case and surrounding spaces are ignored. ``match_kind`` is, in order of precedence: 'exact', 'alias' (whose
    target must exist verbatim), 'spelling' (the smallest edit distance, up to ``max_distance``) or 'none'.
    """
    normalized_terms = checkpointed(
        terms.selectExpr("*", "lower(trim(term)) AS _plain")
    )
    candidates = checkpointed(
        values.selectExpr(
            "column_name", "value AS matched_value", "lower(trim(value)) AS candidate"
        )
    )

    fuzzy_matches = edit_distance_join(
        normalized_terms.selectExpr("_plain AS term"), candidates, max_distance
    ).join(candidates, "candidate")
    match_kind_expr = "IF(distance = 0, 'exact', 'spelling') AS match_kind"
    matches = fuzzy_matches.selectExpr(
        "term AS _plain", match_kind_expr, "column_name", "matched_value", "distance"
    )
    if aliases:
        values_sql = ", ".join(
            f"({literal(alias.lower())}, 'alias', {literal(value)})"
            for alias, value in aliases.items()
        )
        aliases_df = terms.sparkSession.sql(
            f"VALUES {values_sql} AS aliases (_plain, match_kind, matched_value)"
        )
        matches = union_by_name(
            [matches, aliases_df.join(candidates, "matched_value").drop("candidate")]
        )

    # Alias matches have a null distance and rank between an exact match and an edit distance of 1.
    ranked = matches.selectExpr("*", "coalesce(distance, 0.5) AS _rank")
    best_matches = deduplicate_by_key(
        ranked, ["_plain"], ["_rank", "column_name", "matched_value"]
    )
    return (
        normalized_terms.join(best_matches, "_plain", "left")
        .drop("_plain", "_rank")
        .fillna({"match_kind": "none"})
    )
