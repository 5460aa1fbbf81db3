"""Read-only file count and size metrics for stored tables."""

from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row

from tallyhouse.operators.aggregates import summarize
from tallyhouse.sources.files import list_files
from tallyhouse.sources.stored import StoredTable

MEGABYTE = 1 << 20
TARGET_FILE_BYTES = 128 * MEGABYTE


class Extent(NamedTuple):
    """The file count and total size of one or more folders."""

    files: int
    size_bytes: int

    @classmethod
    def of(cls, extents: Iterable["Extent"]) -> "Extent":
        """Return the sum of the given extents."""
        return cls(*map(sum, zip((0, 0), *extents)))

    def is_fragmented(self, target_bytes: int) -> bool:
        """Return whether the average file size is less than half the target."""
        return self.size_bytes < self.files * target_bytes / 2

    def files_needed(self, target_bytes: int) -> int:
        """Return the number of target-size files needed to store the data."""
        return -(-self.size_bytes // target_bytes)


def list_data_files(
    table: StoredTable, folders: Iterable[str] | None = None
) -> DataFrame:
    """List ``file`` and ``size_bytes`` for data files in the current or given folders, without opening them."""
    locations = map(table.location, table.version.paths if folders is None else folders)
    return list_files(table.spark, locations).select("file", "size_bytes")


def summarize_file_health(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return one row with the file count, total and average size, and whether the average is under half the target."""
    totals_df = summarize(
        list_data_files(table),
        [],
        num_files="count(*)",
        size_bytes="coalesce(sum(size_bytes), 0)",
    )
    mean_bytes = "size_bytes / greatest(num_files, 1)"
    return totals_df.selectExpr(
        "*",
        f"{mean_bytes} / {MEGABYTE} AS avg_file_mb",
        f"{mean_bytes} < {target_bytes} / 2 AS needs_compaction",
    )


def aggregate_by_folder(files_df: DataFrame, **measures: str) -> dict[str, Row]:
    """Group rows by the table folder in their ``file`` path and collect one aggregated row per folder."""
    folders_df = summarize(
        files_df,
        {"folder": "regexp_extract(file, '.*/data/(write=.*)/', 1)"},
        **measures,
    )
    return {unquote(row.folder): row for row in folders_df.collect()}


def get_folder_sizes(table: StoredTable) -> dict[str, Extent]:
    """Return the file count and total bytes of each folder in the current table version."""
    totals = aggregate_by_folder(
        list_data_files(table), files="count(*)", size_bytes="sum(size_bytes)"
    )
    return {
        folder: Extent(row.files, row.size_bytes)
        for folder, row in sorted(totals.items())
    }
