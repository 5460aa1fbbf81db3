"""Fact-to-dimension joins that handle large dimensions and skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit

from tallyhouse.functions.selections import Between, all_of, any_of, selected
from tallyhouse.functions.text import literal, quoted
from tallyhouse.plans.checkpoints import checkpointed
from tallyhouse.plans.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 10_000
# Sample about this many bytes of key data per shuffle partition, capped at MAX_SAMPLE_FRACTION of the rows.
SAMPLE_BYTES_PER_PARTITION = 16 << 10
MAX_SAMPLE_FRACTION = 0.05
MIN_SAMPLE_OCCURRENCES = 20
# Salted keys are hash-partitioned, so several salts per partition are needed to balance the load.
SALTS_PER_PARTITION = 16
GRID_TILE_ROWS = 10_000
MAX_KEY_RANGES = 128
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


@dataclass(frozen=True, eq=False)
class Lookup:
    """A dimension projected to the columns to add, with a join ``key`` named the same as in the fact table."""

    rows: DataFrame
    key: str


def star_join(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join each dimension to the fact table.

    Dimensions within the broadcast threshold are broadcast to avoid shuffling the facts. Larger ones use a shuffle
    join with hot keys salted: their fact rows are distributed by a hash of ``spread_by``, which should distinguish
    fact rows, and only their dimension rows are replicated. Filter the facts first, since ``find_hot_keys`` scans
    them.
    """
    large_dims = {
        lookup.key: lookup.rows for lookup in lookups if not fits_broadcast(lookup.rows)
    }
    hot_keys = find_hot_keys(facts, list(large_dims)).collect() if large_dims else []
    for lookup in lookups:
        if lookup.key not in large_dims:
            facts = facts.join(broadcast(lookup.rows), lookup.key, how)
    for key, dim_df in large_dims.items():
        # Keys must cast to the same string on both sides, which is guaranteed only for identical or integer types.
        key_types = {dict(df.dtypes)[key] for df in (facts, dim_df)}
        keys_to_salt = (
            [row for row in hot_keys if row.key_column == key]
            if len(key_types) == 1 or key_types <= INTEGER_TYPES
            else []
        )
        fact_salt, dim_salts = _build_salt_exprs(
            key, _salt_count(key, keys_to_salt), spread_by
        )
        facts = (
            facts.selectExpr("*", fact_salt)
            .join(dim_df.selectExpr("*", dim_salts), [key, "_salt"], how)
            .drop("_salt")
        )
    return facts


def build_star_join_query(
    fact_table: str,
    lookups: Mapping[str, str],
    spread_by: Sequence[str],
    salted: Mapping[str, str] | None = None,
) -> str:
    """Build view SQL for an inner ``star_join`` from a fact table name and a dimension query per join key.

    ``salted`` maps each large dimension's join key to a table of ``find_hot_keys`` results. The view joins that
    table, so refreshing it keeps the salting up to date. Its contents never affect the view's results.
    """
    query, salted = f"SELECT * FROM {fact_table}", salted or {}
    for key in sorted(lookups, key=lambda key: key in salted):
        if key not in salted:
            query = (
                f"SELECT * FROM ({query}) JOIN ({lookups[key]}) USING ({quoted(key)})"
            )
            continue
        salted_facts, replicated_dim = (
            f"""SELECT /*+ BROADCAST(hot) */ side.*, {salt_expr} FROM ({subquery}) side
                LEFT JOIN {salted[key]} hot ON hot.key_column = {literal(key)} AND hot.key_hash = {_key_hash(key)}"""
            for subquery, salt_expr in zip(
                (query, lookups[key]),
                _build_salt_exprs(key, "coalesce(hot.salts, 1)", spread_by),
            )
        )
        query = f"SELECT * EXCEPT (_salt) FROM ({salted_facts}) JOIN ({replicated_dim}) USING ({quoted(key)}, _salt)"
    return query


def find_hot_keys(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample the facts to find up to ``MAX_HOT_KEYS`` keys that would each fill over half a shuffle partition.

    Returns ``key_column``, ``key_hash`` and a ``salts`` count proportional to the key's frequency. These affect
    only how the join is partitioned, so an inaccurate estimate cannot change its result.
    """
    keys_df = facts.selectExpr(*map(quoted, columns))
    num_partitions = get_shuffle_partitions(facts)
    fraction = min(
        SAMPLE_BYTES_PER_PARTITION
        * num_partitions
        / max(estimate_size_bytes(keys_df), 1),
        MAX_SAMPLE_FRACTION,
    )
    stack_args = ", ".join(
        f"{literal(column)}, {_key_hash(column)}" for column in columns
    )
    sample_df = keys_df.sample(max(fraction, 1e-6), seed=0).selectExpr(
        f"stack({len(columns)}, {stack_args})"
    )
    counts_df = (
        sample_df.toDF("key_column", "key_hash")
        .groupBy("key_column", "key_hash")
        .count()
    )
    fill_ratio = (
        col("count")
        * num_partitions
        * len(columns)
        / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = counts_df.withColumn("filled", fill_ratio).where(
        f"filled > 0.5 AND count >= {MIN_SAMPLE_OCCURRENCES}"
    )
    num_salts_expr = (
        f"shiftleft(1, int(ceil(log2(filled * {SALTS_PER_PARTITION})))) AS salts"
    )
    return (
        hot_keys_df.orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr("key_column", "key_hash", num_salts_expr)
    )


def _key_hash(key: str) -> str:
    return f"xxhash64(string({quoted(key)}))"


def _salt_count(key: str, hot_keys: Sequence[Row]) -> str:
    """Build a SQL expression for a row's salt count. Counts are powers of two, so few CASE branches are needed."""

    def build_in_predicate(rows: Iterable[Row]) -> str:
        return f"{_key_hash(key)} IN ({', '.join(f'{row.key_hash}L' for row in rows)})"

    salt_counts = sorted({row.salts for row in hot_keys}, reverse=True)
    cases = " ".join(
        f"WHEN {build_in_predicate(row for row in hot_keys if row.salts == n)} THEN {n}"
        for n in salt_counts
    )
    return (
        f"CASE WHEN NOT {build_in_predicate(hot_keys)} THEN 1 {cases} END"
        if hot_keys
        else "1"
    )


def _build_salt_exprs(
    key: str, num_salts_expr: str, spread_by: Sequence[str]
) -> tuple[str, str]:
    """Build the fact and dimension ``_salt`` expressions. Null fact keys never match, so they can take any salt."""
    hash_expr = f"hash({', '.join(map(quoted, spread_by))})"
    return (
        f"IF({quoted(key)} IS NULL, {hash_expr}, pmod({hash_expr}, {num_salts_expr})) AS _salt",
        f"explode(sequence(0, {num_salts_expr} - 1)) AS _salt",
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using a null-safe left semi join."""
    return df.join(*_build_key_probe(other, keys), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using a null-safe left anti join."""
    return df.join(*_build_key_probe(other, keys), "left_anti")


def filter_by_key_ranges(
    df: DataFrame, other: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Prefilter ``df`` for a ``semi_join`` using the min and max of each integer or date key in ``other``.

    Unlike the join, these predicates are pushed down to the scan, so a batch of recent keys skips most of a large
    table. ``per`` lists partition columns on which matching rows agree, and gives each partition its own bounds.
    With more than ``MAX_KEY_RANGES`` partitions, global bounds are used instead.
    """
    range_keys = [
        quoted(name)
        for name, dtype in other.dtypes
        if name in keys and dtype in {*INTEGER_TYPES, "date"}
    ]
    stats_exprs = [
        expr(f"struct(min({key}), max({key}), any({key} IS NULL))")
        for key in range_keys
    ]
    partition_stats = (
        other.groupBy(*per).agg(count("*"), *stats_exprs).take(MAX_KEY_RANGES + 1)
    )
    if len(partition_stats) > MAX_KEY_RANGES:
        return filter_by_key_ranges(df, other, keys)

    def build_range_filter(stats: Row) -> Column:
        conditions = [
            selected(col(column), [value]) for column, value in zip(per, stats)
        ]
        for key, (min_value, max_value, has_null) in zip(
            map(col, range_keys), stats[len(per) + 1 :]
        ):
            in_range = (
                lit(False)
                if min_value is None
                else selected(key, Between(min_value, max_value))
            )
            conditions.append(in_range | key.isNull() if has_null else in_range)
        return all_of(conditions)

    return df.where(any_of(map(build_range_filter, partition_stats)))


def _build_key_probe(other: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    probe_df = other.selectExpr(
        *(f"{quoted(key)} AS _probe{i}" for i, key in enumerate(keys))
    )
    if not fits_broadcast(probe_df):
        # Deduplicate because Spark cannot split a skewed key on the right side of a shuffled semi or anti join.
        probe_df = probe_df.distinct()
    return probe_df, expr(
        " AND ".join(f"{quoted(key)} <=> _probe{i}" for i, key in enumerate(keys))
    )


def full_outer_join(keys: Sequence[str], /, **sides: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join of two DataFrames that each have one row per key.

    Returns the keys and one struct column per side, holding that side's full row or null if it has no match.
    """
    (left, left_df), (right, right_df) = sides.items()
    key_cols = [quoted(key) for key in keys]
    join_condition = expr(
        " AND ".join(f"{left}.{key} <=> {right}.{key}" for key in key_cols)
    )
    joined_df = left_df.selectExpr(f"struct(*) AS {left}").join(
        right_df.selectExpr(f"struct(*) AS {right}"), join_condition, "full"
    )
    return joined_df.selectExpr(
        *(f"coalesce({left}.{key}, {right}.{key}) AS {key}" for key in key_cols),
        left,
        right,
    )


def cross_join_axes(long_axis: DataFrame, short_axis: DataFrame) -> DataFrame:
    """Cross join two report axes to produce one row per cell, including cells with no data.

    The long axis is hashed into tiles of about ``GRID_TILE_ROWS`` rows and the short axis is replicated per tile.
    Neither has to fit in memory, and the cost is proportional to the output size.
    """
    long_axis = checkpointed(long_axis)
    num_tiles = max(ceil(long_axis.count() / GRID_TILE_ROWS), 1)
    tiled_df = long_axis.selectExpr("*", f"pmod(hash(*), {num_tiles}) AS _tile")
    replicated_df = short_axis.selectExpr(
        "*", f"explode(sequence(0, {num_tiles - 1})) AS _tile"
    )
    return tiled_df.join(replicated_df, "_tile").drop("_tile")
