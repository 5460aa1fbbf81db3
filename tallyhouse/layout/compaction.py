"""Compact small files into fewer, larger files."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column

from tallyhouse.layout.health import (
    TARGET_FILE_BYTES,
    Extent,
    get_folder_sizes,
    aggregate_by_folder,
)
from tallyhouse.layout.rewriting import RewriteResult, publish_rewrite
from tallyhouse.session import clone_session
from tallyhouse.sources.stored import StoredTable


def compact(
    table: StoredTable,
    where: Column | str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> RewriteResult:
    """Compact fragmented folders into files of about ``target_bytes``. A rerun is a no-op.

    If ``where`` is given, only folders containing a matching row are considered. They are rewritten in full.
    """
    last_compacted = table.properties.get("compacted", [])
    if set(table.version.paths) <= set(last_compacted):
        return RewriteResult()
    extents = get_folder_sizes(table)
    if where is not None:
        matching_folders = aggregate_by_folder(
            table.read().where(where).selectExpr("_metadata.file_path AS file")
        )
        extents = {folder: extents[folder] for folder in matching_folders}

    partitions = defaultdict(dict)
    for folder, extent in extents.items():
        partitions[table.partition_of(folder)][folder] = extent
    to_rewrite = [
        folder
        for partition in partitions.values()
        for folder in select_compaction_candidates(
            partition, target_bytes, last_compacted
        )
    ]
    if not to_rewrite:
        return RewriteResult()

    # Size scan partitions to the target file size so that an unpartitioned table needs no shuffle.
    compaction_conf = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
    }
    configured_table = StoredTable(
        clone_session(table.spark, compaction_conf), table.root
    )
    staged = configured_table.stage(configured_table.read(to_rewrite))
    return publish_rewrite(table, to_rewrite, staged, compacted=staged)


def select_compaction_candidates(
    extents: Mapping[str, Extent],
    target_bytes: int,
    last_compacted: Collection[str] = (),
) -> list[str]:
    """Select fragmented folders, plus the smallest other folder if needed, when merging reduces the file count.

    The previous compaction's output is skipped until there are other small files to merge with it.
    """
    fragmented = [
        folder
        for folder, extent in extents.items()
        if extent.is_fragmented(target_bytes)
    ]
    if all(folder in last_compacted for folder in fragmented):
        return []
    unfragmented = sorted(
        extents.keys() - fragmented, key=lambda folder: extents[folder].size_bytes
    )
    for folders in (fragmented, fragmented + unfragmented[:1]):
        combined = Extent.of(extents[folder] for folder in folders)
        if (
            combined.is_fragmented(target_bytes)
            and combined.files_needed(target_bytes) < combined.files
        ):
            return folders
    return []
