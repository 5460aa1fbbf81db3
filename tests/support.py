"""Test helpers for building small tables, comparing results and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS, table_path


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema. Requires an active Spark session."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def append_source_file(source_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to a source table stored as a directory."""
    table_dir = Path(table_path(source_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def resolve_local_path(location: str) -> Path:
    """Resolve a ``file:`` location to a local file or directory, which must exist."""
    return Path(location.removeprefix("file:")).resolve(strict=True)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a rounding tolerance far below one cent."""
    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(rows.elements(), key=_rounded_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert unexpected == [tuple(map(_approx_if_float, row)) for row in missing]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def operators_run(spark: SparkSession) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the operator names of every plan executed in the block."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start_offset = _get_flushed_log_size(spark, log_path)
    operators = set()
    yield operators
    _get_flushed_log_size(spark, log_path)
    with log_path.open("rb") as events:
        events.seek(start_offset)
        operators.update(
            name.decode()
            for event in events
            for name in re.findall(rb'"nodeName":"(\w+)', event)
        )


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _get_flushed_log_size(spark: SparkSession, log_path: Path) -> int:
    # Spark flushes the event log when a job ends, so run a trivial job.
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return log_path.stat().st_size


def _rounded_sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-13, abs=1e-13)
        if isinstance(value, float)
        else value
    )
