"""A Parquet table with atomic commits, stored as one folder per write and partition."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.selections import selected
from tallyhouse.sources import catalog
from tallyhouse.sources.steps import Step
from tallyhouse.sources.versions import VersionedFolder


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select().to(struct_type.toNullable())


class StoredTable(VersionedFolder):
    """Standard Spark reads and writes on top of a ``VersionedFolder``, registered in the catalog as ``name``.

    A write may identify the load or batch it applies. The identifier is committed together with the rows, so a job
    that checks ``has_applied`` first is idempotent, no matter where a previous run was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] | None = None,
        name: str | None = None,
    ):
        """Open a table. Writes use ``partition_by``, which defaults to the table's existing partitioning."""
        super().__init__(spark, root)
        self.name = name
        self._view = self._view_shape = None
        self._registers_later = False
        self.partition_by = (
            self.properties.get("partition_by", [])
            if partition_by is None
            else list(partition_by)
        )

    @property
    def loads(self) -> list[int]:
        """The numbers of the applied loads, in commit order."""
        return list(map(int, self.properties.get("loads", {})))

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.root}")
        return StructType.fromJson(self.properties["schema"])

    def has_applied(self, step: Step) -> bool:
        """Return whether a load or batch was applied. Raise ResumeError if it conflicts with the committed state."""
        return step.is_noted_in(self.properties)

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given folders. Later commits do not affect the result."""
        schema = self.schema
        locations = [
            self.location(path)
            for path in (self.version.paths if folders is None else folders)
        ]
        reader = self.spark.read.schema(schema)
        if self.properties["partition_by"] and locations:
            return (
                reader.option("basePath", self.location())
                .parquet(*locations)
                .select(schema.names)
            )
        return reader.parquet(*locations)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions matching the partition values in ``rows``. All other partitions are pruned."""
        stored_df = self.read()
        if self.version.paths:
            for column in self.partition_by:
                values = [row[0] for row in rows.select(column).distinct().collect()]
                stored_df = stored_df.where(
                    selected(col(column), values) if values else lit(False)
                )
        return stored_df

    def partition_of(self, folder: str) -> str:
        """Return a folder's ``column=value`` partition path, or an empty string if the table is unpartitioned."""
        return folder.partition("/")[2] if self.partition_by else ""

    def create(self, schema: StructType, **properties: Any) -> None:
        """Create an empty table if none exists.

        The ``shown_through`` property holds projections that the catalog view applies to the stored rows.
        """
        if not self.exists:
            self.publish([], self._shape(schema) | properties)

    def stage(self, rows: DataFrame, rebalance: bool = True) -> list[str]:
        """Write rows to new, uncommitted folders, one per partition, and return their relative paths.

        Rebalancing adds a shuffle for partitioned tables. It coalesces a small partition into one file and splits
        a large one across tasks; without it, every task writes a file to each partition it has rows for.
        """
        folder = self.new_folder()
        if self.partition_by and rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(self.location(folder))
        return (
            self.subfolders(folder, len(self.partition_by))
            if self.partition_by
            else [folder]
        )

    def replace(
        self, rows: DataFrame, rebalance: bool = True, **properties: Any
    ) -> None:
        """Overwrite the whole table with ``rows``, discarding its previous properties."""
        self.publish(self.stage(rows, rebalance), self._shape(rows.schema) | properties)

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        """Append rows without modifying existing folders."""
        self._expect(rows.schema)
        self.swap([], self.stage(rows), step)

    def replace_partitions(self, rows: DataFrame, step: Step | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        An unpartitioned table is treated as a single partition.
        """
        self._expect(rows.schema)
        self.swap_partitions(self.stage(rows), step)

    def swap_partitions(self, staged: Sequence[str], step: Step | None = None) -> None:
        """Commit staged folders, replacing the current folders of the same partitions."""
        partitions = set(map(self.partition_of, staged))
        self.swap(
            [
                folder
                for folder in self.version.paths
                if self.partition_of(folder) in partitions
            ],
            staged,
            step,
        )

    def swap(
        self,
        removed: Iterable[str],
        staged: Sequence[str],
        step: Step | None = None,
        **properties: Any,
    ) -> None:
        """Commit a version in which the ``staged`` folders replace the ``removed`` ones."""
        removed = set(removed)
        retained = [folder for folder in self.version.paths if folder not in removed]
        self.publish(
            [*retained, *staged],
            (step.noted_in(self.properties) if step else self.properties) | properties,
        )

    def publish(self, paths: Iterable[str], properties: Mapping[str, Any]) -> None:
        """Commit ``paths`` as the current version, then update the catalog unless registration is deferred."""
        super().publish(paths, properties)
        if not self._registers_later:
            self.register()

    @contextmanager
    def registering_once(self) -> Iterator[None]:
        """Defer catalog registration across several commits and register once on exit, even after an error."""
        self._registers_later = True
        try:
            yield
        finally:
            self._registers_later = False
            self.register()

    def register(self) -> None:
        """Register the current version: as an external table if saved as one unpartitioned folder, else as a view."""
        if not (self.name and self.exists):
            return
        schema = self.schema.toNullable()
        folders = self.version.paths
        props = self.properties
        if "comment" in props and len(folders) == 1 and not props["partition_by"]:
            catalog.register_external_table(
                self.spark, self.name, schema, self.location(*folders), props["comment"]
            )
            return
        layout = schema, props["partition_by"]
        if self._view_shape != layout:
            self._view, self._view_shape = (
                catalog.FolderView(self.spark, self.name, *layout, self.location()),
                layout,
            )
        self._view.show(folders, props.get("shown_through", []), props.get("comment"))

    def _shape(self, schema: StructType) -> dict[str, Any]:
        return {"schema": schema.jsonValue(), "partition_by": self.partition_by}

    def _expect(self, schema: StructType) -> None:
        self.create(schema)
        stored_schema = self.schema
        if {field.simpleString() for field in stored_schema} != {
            field.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.root} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        if self.properties["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.root} is not partitioned by {self.partition_by}; only `replace` changes that"
            )
