"""Applying a feed of corrected rows to a table that holds one current row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyhouse.functions.text import quoted
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import (
    INTEGER_TYPES,
    semi_join,
    anti_join,
    full_outer_join,
)
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.plans.checkpoints import checkpoint_to_parquet
from tallyhouse.sources.stored import StoredTable

MAX_BLOCKS = 1024
_METADATA_COLUMNS = ("merge_action", "written_in", "key_block")


class Deliveries:
    """A feed in which rows that share a key and stamp but differ contradict each other: none of them can win."""

    def __init__(self, feed: DataFrame, keys: Sequence[str], stamp: str):
        self._feed = feed
        self._keys = list(keys)
        self._stamp = stamp
        self._identity = [*keys, stamp]
        self._versions = checkpoint_to_parquet(feed.distinct())
        # Once written, the few disputed keys have a known size, and nothing need be shuffled to meet them.
        rivals = summarize(self._versions, self._identity, _versions="count(*)")
        self._disputed = checkpoint_to_parquet(rivals.where("_versions > 1"))

    def latest(self, among: str = "true") -> DataFrame:
        """For each key, the undisputed row with the latest stamp among those that pass a condition."""
        undisputed = anti_join(
            self._versions.where(among), self._disputed, self._identity
        )
        return deduplicate_by_key(undisputed, self._keys, [desc(self._stamp)])

    def conflicts(self) -> DataFrame:
        """The delivered rows that are disputed, copies included."""
        return semi_join(self._feed, self._disputed, self._identity)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError if a key stands in more than one row."""
    if (
        repeated := summarize(rows, keys, _rows="count(*)")
        .where("_rows > 1")
        .drop("_rows")
        .first()
    ):
        raise ValueError(f"more than one row has the key {repeated.asDict()}")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` with each change replacing its key's whole row or joining as a new one.

    Both sides hold each key once. An added column ``merge_action`` is 'updated', 'inserted' or 'kept'.
    """
    pairs = full_outer_join(keys, _old=target, _new=changes.select(target.columns))
    action = "CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted' ELSE 'updated' END"
    chosen = pairs.selectExpr(
        "coalesce(_new, _old) AS _row", f"{action} AS merge_action"
    )
    return chosen.select("_row.*", "merge_action")


class MergedTable:
    """A stored table with one row per key, kept current by merges that rewrite only the partitions they affect.

    Corrections cluster in recent keys, so where the first key is an integer, runs of ``keys_per_block``
    neighbouring values share a partition. Other keys are hashed. There are at most ``MAX_BLOCKS`` partitions.
    """

    def __init__(
        self, table: StoredTable, keys: Sequence[str], keys_per_block: int = 1 << 24
    ):
        self.table = table
        self.keys = list(keys)
        self._keys_per_block = table.properties.get("keys_per_block", keys_per_block)
        table.partition_by = ["key_block"]

    def replace(self, rows: DataFrame) -> None:
        """Start over with ``rows``, which hold each key once."""
        inserted = self._laid_out(rows.selectExpr("*", "'inserted' AS merge_action"))
        self.table.replace(inserted, keys_per_block=self._keys_per_block)

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``. A key that stands twice among them is an error, and the table stays as it was."""
        self.table.swap_partitions(self.stage_merge(changes))

    def stage_merge(self, changes: DataFrame) -> list[str]:
        """All of ``merge`` but its last step: new folders for the partitions that hold a changed key."""
        require_unique(changes, self.keys)
        return self.table.stage(
            self._laid_out(upsert(self.read_near(changes), changes, self.keys))
        )

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self.table.read().drop(*_METADATA_COLUMNS)

    def read_near(self, changes: DataFrame) -> DataFrame:
        """The current rows of the partitions that ``changes`` fall into."""
        return self.table.read_partitions_of(self._laid_out(changes)).drop(
            *_METADATA_COLUMNS
        )

    def read_with_actions(self) -> DataFrame:
        """The current rows with ``merge_action``: what the latest change to the table did to each."""
        action = expr(
            f"IF(written_in = {self.table.version.number}, merge_action, 'kept')"
        )
        return (
            self.table.read()
            .withColumn("merge_action", action)
            .drop("written_in", "key_block")
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        key = quoted(self.keys[0])
        is_integer = dict(rows.dtypes)[self.keys[0]] in INTEGER_TYPES
        block = f"{key} DIV {self._keys_per_block}" if is_integer else f"hash({key})"
        stamp = self.table.version.number + 1
        return rows.selectExpr(
            "*",
            f"{stamp} AS written_in",
            f"int(pmod({block}, {MAX_BLOCKS})) AS key_block",
        )
