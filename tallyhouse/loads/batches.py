"""Incremental loading of feeds whose rows are tagged with a load batch number."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import semi_join, anti_join, filter_by_key_ranges
from tallyhouse.plans.checkpoints import checkpoint_to_parquet
from tallyhouse.sources.steps import Load, Step
from tallyhouse.sources.stored import StoredTable

LOAD_COLUMN = "load_batch"


def split_last_load(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into the rows from all earlier loads and the rows from the latest load."""
    latest_load = lit(feed.agg(F.max(LOAD_COLUMN)).first()[0])
    return feed.where(col(LOAD_COLUMN) < latest_load), feed.where(
        col(LOAD_COLUMN) == latest_load
    )


def list_loads(feed: DataFrame, load_column: str = LOAD_COLUMN) -> list[Load]:
    """Return the loads in a feed with their row counts, oldest first."""
    row_counts = dict(feed.groupBy(load_column).count().collect())
    if None in row_counts:
        raise ValueError(f"{row_counts[None]} rows have no {load_column}")
    return [Load(number, row_counts[number]) for number in sorted(row_counts)]


def pending_loads(
    table: StoredTable, feed: DataFrame, load_column: str = LOAD_COLUMN
) -> list[Load]:
    """Return the loads not yet applied to the table.

    Raises an error if a load was applied with a different row count, for example because a file arrived late.
    """
    return [
        load for load in list_loads(feed, load_column) if not table.has_applied(load)
    ]


def filter_by_loads(
    feed: DataFrame, loads: Iterable[Load], load_column: str = LOAD_COLUMN
) -> DataFrame:
    """Return the rows that belong to the given loads."""
    return feed.where(col(load_column).isin([load.number for load in loads]))


def append_loads(table: StoredTable, feed: DataFrame) -> None:
    """Append the ``pending_loads``, oldest first, each in its own folder.

    All loads are staged in a single write; each is then committed as a separate append.
    """
    pending = pending_loads(table, feed)
    staging_dir = table.new_folder()
    if pending:
        pending_df = (
            filter_by_loads(feed, pending)
            .withColumn("load", col(LOAD_COLUMN))
            .hint("rebalance", "load")
        )
        pending_df.write.partitionBy("load").parquet(table.location(staging_dir))
    with table.registering_once():
        table.create(feed.schema)
        for load in pending:
            table.swap([], [f"{staging_dir}/load={load.number}"], load)


def filter_new_rows(
    table: StoredTable, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table. Rows with equal keys must belong to the same partition.

    Incoming rows are checkpointed so they are computed once. Only their key range is read from each affected
    partition, so a few late-arriving rows do not widen the scan. If they fit within the broadcast threshold, the
    existing rows are filtered without a shuffle.
    """
    if not table.version.paths:
        return rows
    rows = checkpoint_to_parquet(rows)
    existing_df = filter_by_key_ranges(table.read(), rows, keys, per=table.partition_by)
    return anti_join(rows, semi_join(existing_df, rows, keys), keys)


def append_unseen(
    table: StoredTable, rows: DataFrame, keys: Sequence[str], step: Step
) -> None:
    """Append the rows with new keys, unless ``step`` was already applied. Keys must be unique within ``rows``."""
    if not table.has_applied(step):
        table.append(filter_new_rows(table, rows, keys), step)
