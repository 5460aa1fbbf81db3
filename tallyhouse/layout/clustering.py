"""Cluster a table so that each file covers a narrow range of every clustering column.

A plain sort only clusters by its first column. Instead, each column is split into quantile buckets and rows
are ordered along a serpentine space-filling curve through the resulting grid, so adjacent rows are close in
every column. The curve is then range-partitioned into equally sized files.

Rows need far more space during a sort than in Parquet, so a large file is not sorted by a single task. Its range is
split into runs, each sorted by a separate task, and the runs are concatenated into the file in arrival order.
"""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from tallyhouse.functions.text import quoted
from tallyhouse.layout.health import (
    MEGABYTE,
    TARGET_FILE_BYTES,
    Extent,
    list_data_files,
    get_folder_sizes,
    aggregate_by_folder,
)
from tallyhouse.layout.rewriting import RewriteResult, publish_rewrite
from tallyhouse.layout.statistics import compute_file_statistics
from tallyhouse.sources.stored import StoredTable

MAX_BUCKETS = 64
SAMPLE_FILES = 256
SAMPLE_ROWS = 10_000

# Approximate per-task sort limits. On-disk size bounds wide rows; the row count bounds highly compressible rows.
STRETCH_BYTES = 32 * MEGABYTE
ROWS_PER_SORTED_RUN = 1_000_000


def clustering_columns(table: StoredTable) -> list[str]:
    """Return the table's clustering columns, or an empty list if it is not clustered."""
    return table.properties.get("cluster_by", [])


def set_clustering(table: StoredTable, columns: Sequence[str]) -> None:
    """Set the columns for future ``cluster`` runs without rewriting files. An empty list disables clustering."""
    if table.partition_by:
        raise ValueError("a table is either partitioned or clustered")
    if unknown := sorted(set(columns) - set(table.schema.names)):
        raise ValueError(f"the table has no columns {unknown}")
    if list(columns) != clustering_columns(table):
        table.publish(
            table.version.paths,
            table.properties | {"cluster_by": list(columns), "placed": []},
        )


def cluster(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> RewriteResult:
    """Incrementally rewrite new, poorly clustered folders. An immediate rerun is a no-op.

    Folders added since the last run (or all folders, after the clustering columns change) are skipped if their files
    are already large and well clustered. Earlier output is reconsidered only once as much new data has arrived,
    so write amplification is logarithmic however many loads follow.
    """
    new_folders = [
        folder
        for folder in table.version.paths
        if folder not in table.properties.get("placed", [])
    ]
    if not new_folders or not clustering_columns(table):
        return RewriteResult()
    extents = get_folder_sizes(table)
    to_rewrite = _find_poorly_clustered_folders(
        table, new_folders, extents, target_bytes
    )
    for folder in sorted(
        extents.keys() - new_folders, key=lambda folder: extents[folder].size_bytes
    ):
        if (
            extents[folder].size_bytes
            <= Extent.of(map(extents.get, to_rewrite)).size_bytes
        ):
            to_rewrite += _find_poorly_clustered_folders(
                table, [folder], extents, target_bytes
            )

    retained = sorted(extents.keys() - to_rewrite)
    if not to_rewrite:
        table.swap([], [], placed=retained)
        return RewriteResult()
    staged = table.stage(
        _repartition_for_clustering(
            table, to_rewrite, Extent.of(map(extents.get, to_rewrite)), target_bytes
        )
    )
    return publish_rewrite(table, to_rewrite, staged, placed=[*retained, *staged])


def _find_poorly_clustered_folders(
    table: StoredTable,
    folders: Sequence[str],
    extents: Mapping[str, Extent],
    target_bytes: int,
) -> list[str]:
    """Find folders whose average file is small or spans over twice the column range expected after a full rewrite."""
    fragmented = [
        folder for folder in folders if extents[folder].is_fragmented(target_bytes)
    ]
    unfragmented = [folder for folder in folders if folder not in fragmented]
    if not unfragmented:
        return fragmented
    columns = clustering_columns(table)
    max_span = min(
        2
        / _buckets_per_column(
            Extent.of(extents.values()).files_needed(target_bytes), len(columns)
        ),
        0.5,
    )
    spans = {
        f"span{i}": _bucket_span_fraction(*sample)
        for i, sample in enumerate(
            _sample_clustering_columns(table, list(extents)).items()
        )
    }
    file_stats_df = compute_file_statistics(table, columns, unfragmented).withColumns(
        spans
    )
    folder_stats = aggregate_by_folder(
        file_stats_df,
        is_wide=" OR ".join(f"avg({span}) > {max_span}" for span in spans),
    )
    return fragmented + [
        folder for folder, stats in folder_stats.items() if stats.is_wide
    ]


def _repartition_for_clustering(
    table: StoredTable, folders: Sequence[str], extent: Extent, target_bytes: int
) -> DataFrame:
    """Repartition ``folders`` into one partition per output file, each made of sorted runs adjacent on the curve."""
    df = table.read(folders)
    columns = [col(quoted(column)) for column in clustering_columns(table)]
    file_count = extent.files_needed(target_bytes)
    runs_per_file = ceil(
        max(extent.size_bytes / STRETCH_BYTES, df.count() / ROWS_PER_SORTED_RUN)
        / file_count
    )
    curve_index = lit(0).cast("bigint")
    if file_count > 1 and len(columns) > 1:
        # Use the maximum bucket count for the last column, since a file boundary can fall anywhere along it.
        bucket_counts = [_buckets_per_column(file_count, len(columns))] * (
            len(columns) - 1
        ) + [MAX_BUCKETS]
        for column, values, bucket_count in zip(
            columns, _sample_clustering_columns(table, folders).values(), bucket_counts
        ):
            bucket_index = _bucket_index(
                column, _compute_bucket_bounds(values, bucket_count)
            )
            curve_index = curve_index * bucket_count + F.abs(
                curve_index % 2 * (bucket_count - 1) - bucket_index
            )
    # Salt the range key with a hash of the source location so that skewed values spread across several files.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    keyed_df = df.withColumns({"_position": curve_index, "_origin": salt})
    partitioned_df = keyed_df.repartitionByRange(
        file_count * runs_per_file, "_position", *columns, "_origin"
    )
    sorted_df = partitioned_df.drop("_position", "_origin").sortWithinPartitions(
        *columns
    )
    if runs_per_file == 1:
        return sorted_df
    return sorted_df.repartitionById(
        file_count, (spark_partition_id() / runs_per_file).cast("int")
    )


def _buckets_per_column(file_count: int, column_count: int) -> int:
    return min(ceil(file_count ** (1 / column_count)), MAX_BUCKETS)


def _compute_bucket_bounds(values: Sequence[Any], bucket_count: int) -> list[Any]:
    """Return the quantile boundaries that split a sorted sample into equally sized buckets."""
    return (
        [values[len(values) * i // bucket_count] for i in range(1, bucket_count)]
        if values
        else []
    )


def _bucket_index(value: Column, bounds: Sequence[Any], offset: int = 0) -> Column:
    """Count the ascending bounds that are <= ``value`` using binary search. Nulls go to the first bucket."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    upper_index = _bucket_index(value, bounds[middle + 1 :], offset + middle + 1)
    return when(value >= lit(bounds[middle]), upper_index).otherwise(
        _bucket_index(value, bounds[:middle], offset)
    )


def _sample_clustering_columns(
    table: StoredTable, folders: Sequence[str]
) -> dict[str, list[Any]]:
    """Return a bounded, sorted sample of each clustering column's non-null values. Sampling only affects layout."""
    columns = clustering_columns(table)
    file_modulus = ceil(list_data_files(table, folders).count() / SAMPLE_FILES)
    sampled_files_df = table.read(folders).where(
        pmod(xxhash64("_metadata.file_path"), file_modulus) == 0
    )
    keys_df = sampled_files_df.selectExpr(*map(quoted, columns))
    sample_rows = keys_df.sample(
        min(SAMPLE_ROWS / max(keys_df.count(), 1), 1.0), seed=0
    ).take(2 * SAMPLE_ROWS)
    return {
        column: sorted(row[column] for row in sample_rows if row[column] is not None)
        for column in columns
    }


def _bucket_span_fraction(column: str, values: Sequence[Any]) -> Column:
    """Return the fraction of buckets spanned by a file's min/max range: 0 for a single value, however frequent."""
    bounds = [
        bound
        for bound in _compute_bucket_bounds(values, MAX_BUCKETS)
        if bound != values[0]
    ]
    min_bucket, max_bucket = (
        _bucket_index(col(quoted(f"{stat}_{column}")), bounds)
        for stat in ("min", "max")
    )
    return (max_bucket - min_bucket) / max(len(bounds), 1)
