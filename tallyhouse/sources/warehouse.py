"""Storage for job output: a root folder for data files and a catalog schema for SQL access."""

import json
import re
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.text import literal
from tallyhouse.plans.checkpoints import new_scratch_path
from tallyhouse.session import clone_session
from tallyhouse.sources import catalog
from tallyhouse.sources.files import Folder, list_files
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS, require_table


class Warehouse:
    """Manages stored tables under ``root``, and catalog tables, views and functions in ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "tallyhouse"):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.schema = _plain(schema)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder, for runs that do not specify one."""
        return cls(spark, new_scratch_path(spark), f"tallyhouse_{uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        """Return the folder path for a table, export or stream."""
        return f"{self.root}/{_plain(name)}"

    def qualified(self, name: str) -> str:
        """Return the schema-qualified name of a table, view or function in this warehouse."""
        return f"{self.schema}.{_plain(name)}"

    def stored(
        self, name: str, partition_by: Sequence[str] | None = None
    ) -> StoredTable:
        """Open and register a table, in case the catalog is new or a previous run stopped before registering it."""
        table = self._opened(name, partition_by)
        table.register()
        return table

    def stored_with(self, property_key: str) -> list[str]:
        """Return the names of the tables whose properties contain ``property_key``."""
        names = (
            match.partition("/")[0]
            for match in Folder(self.spark, self.root).matches("*/versions")
        )
        return [name for name in names if property_key in self._opened(name).properties]

    def signature(self, name: str) -> str:
        """Return a stored or attached table's fingerprint, which changes when a file is added, removed or modified."""
        table = self.stored(name)
        if table.exists:
            locations = map(table.location, table.version.paths)
        else:
            metadata_json = self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
            ).first()[0]
            locations = [json.loads(metadata_json)["location"]]
        return (
            list_files(self.spark, locations)
            .selectExpr("concat_ws('-', count(*), bit_xor(xxhash64(*)))")
            .first()[0]
        )

    def read(self, name: str) -> DataFrame:
        """Read a catalog table or view."""
        return self.spark.table(self.qualified(name))

    def save(
        self,
        name: str,
        df: DataFrame,
        comment: str,
        column_comments: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a catalog table with table and column comments, and return the saved data.

        The catalog is updated only after the write completes, so a failed write leaves the existing table intact.
        Rows are not shuffled for ``partition_by``, so choose low-cardinality columns.
        """
        schema = _with_column_comments(df.schema, column_comments or {})
        catalog.get_table_type(self.spark, self.qualified(name))
        self._opened(name, partition_by).replace(
            df, rebalance=False, schema=schema.jsonValue(), comment=comment
        )
        return self.read(name)

    def insert(self, name: str, df: DataFrame) -> None:
        """Insert rows by column position into a table created by ``save``. Dependent views see them immediately.

        This uses Spark's native INSERT INTO, which adds files to the current folder. For an atomic append,
        use ``StoredTable.append``.
        """
        if not self._opened(name).exists:
            raise ValueError(f"{name} is not one of this warehouse's own tables")
        df.write.insertInto(self.qualified(name))

    def analyze(self, name: str) -> None:
        """Compute a table's catalog statistics (row count and size), which the planner uses to pick join strategies."""
        self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS")

    def attach(self, source_dir: str, *names: str) -> list[str]:
        """Register source tables as external tables so views can reference them, and return their qualified names."""
        for name in names:
            schema = StructType.fromDDL(SCHEMAS[name])
            location = require_table(self.spark, source_dir, name)
            catalog.register_external_table(
                self.spark,
                self.qualified(f"source_{name}"),
                schema,
                location,
                "A source table",
            )
        return [self.qualified(f"source_{name}") for name in names]

    def save_view(self, name: str, query: str, comment: str) -> DataFrame:
        """Create or replace a persistent, non-materialized view and return it as a DataFrame."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {literal(comment)} AS {query}"
        )
        return self.read(name)

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def save_function(
        self, name: str, return_schema: str, query: str, comment: str
    ) -> None:
        """Create or replace a persistent SQL table function that takes no arguments."""
        self.spark.sql(
            f"CREATE OR REPLACE FUNCTION {self.qualified(name)}() RETURNS TABLE ({return_schema}) "
            f"COMMENT {literal(comment)} RETURN {query}"
        )

    def call(self, name: str) -> DataFrame:
        """Call a table function in a cloned session, because Spark resolves it only in the current schema."""
        session = clone_session(self.spark)
        session.catalog.setCurrentDatabase(self.schema)
        return session.sql(f"SELECT * FROM {_plain(name)}()")

    def _opened(
        self, name: str, partition_by: Sequence[str] | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, self.path(name), partition_by, self.qualified(name)
        )


def _plain(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits and underscores"
        )
    return name


def _with_column_comments(
    schema: StructType, comments: Mapping[str, str]
) -> StructType:
    if unknown_columns := sorted(set(comments) - set(schema.names)):
        raise ValueError(
            f"comments for columns that the table lacks: {unknown_columns}"
        )
    metadata_by_column = {
        name: {"comment": comment} for name, comment in comments.items()
    }
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata=metadata_by_column.get(field.name, field.metadata),
            )
            for field in schema.toNullable()
        ]
    )
