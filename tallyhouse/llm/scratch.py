"""Intermediate tables in the shared checkpoint directory, written with eager shuffle file cleanup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.checkpoints import new_scratch_path

# Large binary values do not benefit from dictionary encoding or higher compression levels.
BINARY_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back. This truncates lineage, and the data survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with releasing_shuffles(spark):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed_table(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> Iterator[str]:
    """Temporarily register an external Parquet table bucketed by ``key`` and yield its name.

    Bucketing avoids a shuffle on read. The write options are tuned for large binary values.
    The table is dropped on exit, but its files remain and any DataFrame read from it stays valid.
    """
    table_name = f"bucketed_{uuid4().hex}"
    options = ", ".join(
        f"{option} '{value}'" for option, value in BINARY_WRITE_OPTIONS.items()
    )
    storage_clause = (
        f"USING parquet OPTIONS ({options}) CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION :path",
        {"path": path},
    )
    try:
        with releasing_shuffles(spark):
            yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path under the shared checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def passing_waves(spark: SparkSession) -> Iterator[tuple[str, Callable[[int], None]]]:
    """Yield a ``passing_folder`` for a table partitioned by ``wave``, and a function to delete a partition early."""
    with passing_folder(spark) as path:

        def delete_partition(batch_index: int) -> None:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
                path, f"wave={batch_index:d}"
            )
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )

        yield path, delete_partition
