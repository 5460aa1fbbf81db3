"""Top-N selection, overall and per group, and global ranking without a single-partition sort of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, rank, row_number, spark_partition_id

from tallyhouse.operators.joins import Lookup, star_join
from tallyhouse.plans.checkpoints import checkpointed
from tallyhouse.plans.sizes import fits_broadcast

Order = Sequence[Column | str]

CANDIDATE_FACTOR = 10
BUCKETS_PER_DOUBLING = 1024


def top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows, numbered in a leading ``place`` column. End ``order_by`` with a tie-breaker.

    Each task keeps only its local top rows, and the window processes at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_with_lookup(
    df: DataFrame, lookup: Lookup, n: int, order_by: Order, spread_by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of an inner join with ``lookup``. ``order_by`` may use only columns of ``df``.

    If the lookup is too large to broadcast, only the top candidates are joined first. If that yields at least
    ``n`` matches, no other row can rank in the top ``n``. Otherwise, fall back to joining all rows.
    """
    if not fits_broadcast(lookup.rows):
        candidates_df = checkpointed(
            df.orderBy(*order_by)
            .limit(CANDIDATE_FACTOR * n)
            .join(lookup.rows, lookup.key)
        )
        if candidates_df.count() >= n:
            return top_n(candidates_df, n, order_by)
    return top_n(star_join(df, [lookup], spread_by), n, order_by)


def qualify(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on the result of a window function, like SQL's QUALIFY. For ranks, use ``top_n_per_group``."""
    return df.withColumn("_qualifies", condition).where("_qualifies").drop("_qualifies")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int = 1,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``place``. Null keys form their own group.

    To avoid sending a whole skewed group to one task, each task limits its groups to ``n`` rows before the
    shuffle. Spark does this automatically (as a partial WindowGroupLimit) when ``n`` is below a session
    threshold. Otherwise, the same limit is applied explicitly per input partition.
    """
    rank_expr = rank() if keep_ties else row_number()

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumn("place", rank_expr.over(window)).where(
            col("place") <= n
        )

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_share", spark_partition_id()), [*keys, "_share"]
        ).drop("_share")
    return limit_per_group(df, keys)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by).drop("place")


def build_rank_query(query: str, value_col: str, rank_col: str) -> str:
    """Build SQL that adds a scalable equivalent of ``RANK() OVER (ORDER BY value_col DESC NULLS LAST)`` to a query.

    An unpartitioned window would sort every row in one task. Instead, rows are grouped by value, and the distinct
    values are split into narrow logarithmic buckets that are ranked in parallel. Only the running total of bucket
    sizes uses a single partition, and the number of buckets is bounded by the range of a DECIMAL.
    """
    bucket_expr = f"floor(sign(double({value_col})) * log2(1 + abs(double({value_col}))) * {BUCKETS_PER_DOUBLING})"
    # Equivalent to count(*), but references every column so that both reads of `unranked` have the same plan,
    # which Spark then computes only once.
    count_expr = "count_if(hash(*) <= 2147483647)"
    return f"""
        WITH unranked AS ({query}),
        ties AS (SELECT {value_col} AS tied_value, {bucket_expr} AS band, {count_expr} AS tied FROM unranked GROUP BY ALL),
        bands AS (
            SELECT band, sum(sum(tied)) OVER (ORDER BY band DESC NULLS LAST) - sum(tied) AS above_band
            FROM ties GROUP BY band
        ),
        within_bands AS (
            SELECT *, sum(tied) OVER (PARTITION BY band ORDER BY tied_value DESC) - tied AS above_in_band
            FROM ties
        )
        SELECT unranked.*, 1 + above_band + above_in_band AS {rank_col}
        FROM within_bands
        JOIN bands ON within_bands.band <=> bands.band
        JOIN unranked ON unranked.{value_col} <=> within_bands.tied_value
    """
