"""Aggregation helpers for named SQL expressions, including multiple groupings in a single scan."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

from tallyhouse.functions.selections import any_of
from tallyhouse.functions.text import literal, quoted
from tallyhouse.plans.checkpoints import checkpointed

NamedExpressions = Mapping[str, str]


def named(exprs: NamedExpressions) -> list[str]:
    """Return an ``expression AS name`` select item for each named expression."""
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding each one's label as the first column."""
    return union_by_name(
        [
            df.selectExpr(*named({label_col: literal(label)}), "*")
            for label, df in dfs.items()
        ]
    )


def summarize(
    rows: DataFrame, keys: Sequence[str] | NamedExpressions, /, **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Without keys, always return exactly one row.

    ``keys`` is a sequence of column names or a mapping from alias to SQL expression.
    """
    key_exprs = (
        named(keys) if isinstance(keys, Mapping) else [quoted(key) for key in keys]
    )
    if not measures:
        return rows.selectExpr(*key_exprs).distinct()
    return rows.groupBy(*map(F.expr, key_exprs)).agg(*map(F.expr, named(measures)))


def roll_up(
    summary_df: DataFrame, keys: Sequence[str] | NamedExpressions, *columns: str
) -> DataFrame:
    """Sum additive measures to a coarser grain. Means and ratios must be recomputed afterwards."""
    return summarize(
        summary_df, keys, **{column: f"sum({quoted(column)})" for column in columns}
    )


@dataclass(frozen=True, eq=False)
class Grouping:
    """The keys, measures and optional row filter for one ``summarize`` aggregation."""

    keys: NamedExpressions
    measures: NamedExpressions
    where: Column | None = None


def summarize_groupings(
    rows: DataFrame, groupings: Sequence[Grouping]
) -> list[DataFrame]:
    """Compute several groupings, sharing scans of ``rows`` and its upstream joins where possible.

    A shared scan evaluates all its measures on all its rows. Groupings therefore share a scan only if they have
    the same filter or their filters need the same measures, so a measure never runs on rows excluded from it.
    """
    by_filter = defaultdict(list)
    by_measures = defaultdict(list)
    for grouping in groupings:
        by_filter[str(grouping.where)].append(grouping)
    for same_filter in by_filter.values():
        by_measures[
            frozenset(
                expr for grouping in same_filter for expr in grouping.measures.values()
            )
        ] += same_filter
    results = {
        grouping: df
        for batch in by_measures.values()
        for grouping, df in zip(batch, _summarize_in_one_scan(rows, batch))
    }
    return [results[grouping] for grouping in groupings]


def _summarize_in_one_scan(
    rows: DataFrame, groupings: Sequence[Grouping]
) -> list[DataFrame]:
    """Emulate GROUPING SETS with a separate filter for each set.

    Each row is tagged with the groupings it belongs to and partially aggregated per tag before the shuffle.
    The aggregates are checkpointed eagerly so that reading one result does not recompute the others.
    """
    filters = [
        lit(True) if grouping.where is None else grouping.where
        for grouping in groupings
    ]
    if len(groupings) < 2:
        return [
            summarize(rows.where(*filters), grouping.keys, **grouping.measures)
            for grouping in groupings
        ]

    key_aliases, keys = _assign_expression_aliases(
        "_key", [grouping.keys for grouping in groupings]
    )
    measure_aliases, measures = _assign_expression_aliases(
        "_measure", [grouping.measures for grouping in groupings]
    )
    tags = array(*(when(condition, tag) for tag, condition in enumerate(filters)))
    tagged_df = (
        rows.where(any_of(filters))
        .withColumn("_tag", explode(tags))
        .where("_tag IS NOT NULL")
    )
    aggregated_df = checkpointed(
        summarize(tagged_df, {"_tag": "_tag", **keys}, **measures)
    )

    results = []
    for tag, grouping in enumerate(groupings):
        columns = {name: key_aliases[expr] for name, expr in grouping.keys.items()}
        columns |= {
            name: measure_aliases[expr] for name, expr in grouping.measures.items()
        }
        result_df = aggregated_df.where(f"_tag = {tag}").selectExpr(*named(columns))
        if not grouping.keys and result_df.isEmpty():
            result_df = summarize(rows.limit(0), [], **grouping.measures)
        results.append(result_df)
    return results


def summarize_at_grains(
    rows: DataFrame, grains: Mapping[str, NamedExpressions], measures: NamedExpressions
) -> DataFrame:
    """Compute the same measures at several grains in one scan. Keys outside a row's ``grain`` are null."""
    results = summarize_groupings(
        rows, [Grouping(keys, measures) for keys in grains.values()]
    )
    combined_df = union_with_labels("grain", dict(zip(grains, results)))
    keys = dict.fromkeys(key for keys in grains.values() for key in keys)
    return combined_df.selectExpr(*map(quoted, ["grain", *keys, *measures]))


def _assign_expression_aliases(
    prefix: str, exprs_by_tag: Sequence[NamedExpressions]
) -> tuple[dict[str, str], dict[str, str]]:
    """Map each distinct expression to an alias, and each alias to a CASE expression limited to the tags using it."""
    aliases, guarded_exprs = {}, {}
    for expr in dict.fromkeys(
        expr for exprs in exprs_by_tag for expr in exprs.values()
    ):
        tags = ", ".join(
            str(tag) for tag, exprs in enumerate(exprs_by_tag) if expr in exprs.values()
        )
        aliases[expr] = f"{prefix}{len(aliases)}"
        guarded_exprs[aliases[expr]] = f"CASE WHEN _tag IN ({tags}) THEN {expr} END"
    return aliases, guarded_exprs
