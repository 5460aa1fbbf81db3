"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.support import make_arrow_table

UNLOGGED_EVENTS = [
    *(
        f"SparkListener{event}"
        for event in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The event log records the plan of every query, including a job's intermediate queries.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the source table directory for the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse in a directory whose name requires URI escaping."""
    return Warehouse(spark, str(tmp_path / "ware house"), tmp_path.name)


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and tuples."""

    def create_dataframe(schema: str, *rows: tuple) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return create_dataframe


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
