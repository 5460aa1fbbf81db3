"""Register data folders in the catalog. Existing names are repointed in one statement, so they stay readable."""

import zlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import literal, quoted

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return 'TABLE', 'VIEW' or None. Raise for a managed table, since replacing it would delete its files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{name} exists and was not made by a warehouse")
    return "VIEW" if table_type == "VIEW" else "TABLE"


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str, comment: str
) -> None:
    """Create or repoint an external table. An existing table is dropped and recreated only if its schema changes."""
    table_type = get_table_type(spark, name)
    if table_type == "TABLE" and spark.table(name).schema.toDDL() == schema.toDDL():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
        spark.sql(f"COMMENT ON TABLE {name} IS {literal(comment)}")
        return
    if table_type:
        spark.sql(f"DROP {table_type} {name}")
    table_clauses = f"COMMENT {literal(comment)} LOCATION {literal(location)}"
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {table_clauses}")


class FolderView:
    """A view over a set of folders under ``parent`` that can be swapped atomically.

    A backing table registers each folder as a partition, so filters on ``partition_by`` get partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        parent: str,
    ):
        self._spark = spark
        self._name = name
        self._columns = ", ".join(map(quoted, schema.names))
        self._layout = [quoted(column) for column in ("_folder", *partition_by)]
        self._parent = parent
        self._kind = get_table_type(spark, name)
        self._added = set()
        storage_clauses = f"USING parquet PARTITIONED BY ({', '.join(self._layout)}) LOCATION {literal(parent)}"
        definition = f"({schema.toDDL()}, _folder STRING) {storage_clauses}"
        self._table = f"{name}__folders_{zlib.crc32(definition.encode()):08x}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table} {definition}")

    def show(
        self,
        folders: Sequence[str],
        projections: Sequence[Sequence[str]],
        comment: str | None,
    ) -> None:
        """Create or alter the view to read only ``folders``, applying ``projections`` in order."""
        if new_partitions := [
            self._partition(folder) for folder in folders if folder not in self._added
        ]:
            self._spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
            )
        if self._kind == "TABLE":
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        folder_filter = (
            f"_folder IN ({', '.join(map(literal, folders))})" if folders else "false"
        )
        query = f"SELECT {self._columns} FROM {self._table} WHERE {folder_filter}"
        for select_exprs in projections:
            query = f"SELECT {', '.join(select_exprs)} FROM ({query})"
        self._spark.sql(
            f"{'ALTER' if self._kind == 'VIEW' else 'CREATE'} VIEW {self._name} AS {query}"
        )
        self._kind, self._added = "VIEW", set(folders)
        if comment:
            self._spark.sql(
                f"ALTER VIEW {self._name} SET TBLPROPERTIES ('comment' = {literal(comment)})"
            )

    def _partition(self, folder: str) -> str:
        values = [
            folder,
            *(unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]),
        ]
        sql_values = (
            "NULL" if value == _NULL_PARTITION else literal(value) for value in values
        )
        partition_spec = ", ".join(
            f"{column} = {sql_value}"
            for column, sql_value in zip(self._layout, sql_values)
        )
        return f"PARTITION ({partition_spec}) LOCATION {literal(self._parent + folder)}"
