"""SparkSession configuration and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only mean block sizes, which would hide skewed partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join over sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Refreshes and graph searches repeat their plans; the default of 100 evicts compiled code too early.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_STEPS = 8

# Parquet data expands severalfold when shuffled, so this much input per partition keeps tasks reasonably sized.
SOURCE_BYTES_PER_PARTITION = 64 << 20
MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for performance. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Spark coalesces small partitions but does not split large ones for aggregations or sorts, so it is safer to
    overestimate.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = min(
            source_bytes // SOURCE_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def clone_session(
    spark: SparkSession, overrides: Mapping[str, Any] | None = None
) -> SparkSession:
    """Create a session with the caller's configuration plus ``overrides``, leaving the original unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            try:
                session.conf.set(name, value)
            except AnalysisException as error:
                # A reused session also lists configs that can only be set at application startup.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    for name, value in (overrides or {}).items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in the order given.

    The steps inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
