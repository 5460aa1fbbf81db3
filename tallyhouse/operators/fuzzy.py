"""Fuzzy string matching by edit distance, without a cross join."""

from pyspark.sql import DataFrame


def edit_distance_join(
    terms: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return every ``term`` and ``candidate`` pair within ``max_distance`` edits, with its ``distance``.

    If a candidate is split into ``max_distance + 1`` segments, at least one appears unchanged in any matching
    term, near its original position. An equi-join on segments therefore finds every match, and Levenshtein
    distance is computed only for the joined pairs (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    num_segments = max_distance + 1
    start = f"int(size * piece DIV {num_segments})"
    width = f"int(size * (piece + 1) DIV {num_segments}) - {start}"
    segment_ids_expr = f"explode(sequence(0, {max_distance})) AS piece"

    index_df = (
        candidates.select("candidate")
        .distinct()
        .selectExpr("*", "length(candidate) AS size", segment_ids_expr)
    )
    index_df = index_df.selectExpr(
        "*", f"substr(candidate, 1 + {start}, {width}) AS text"
    )

    lengths_expr = f"explode(sequence(greatest(length(term) - {max_distance}, 0), length(term) + {max_distance})) AS size"
    probe_df = (
        terms.select("term")
        .distinct()
        .selectExpr("*", lengths_expr)
        .selectExpr("*", segment_ids_expr)
        # At least one unchanged segment has at most `piece` edits before it and the remaining edits after it.
        .selectExpr("*", "explode(sequence(-piece, piece)) AS shift")
        .where(
            f"abs(length(term) - size - shift) <= {max_distance} - piece AND {start} + shift >= 0"
        )
        .selectExpr(
            "term",
            "size",
            "piece",
            f"substr(term, 1 + {start} + shift, {width}) AS text",
        )
    )
    pairs_df = probe_df.join(index_df, ["size", "piece", "text"])
    scored_df = pairs_df.selectExpr(
        "term", "candidate", f"levenshtein(term, candidate, {max_distance}) AS distance"
    )
    return scored_df.where("distance >= 0").distinct()
