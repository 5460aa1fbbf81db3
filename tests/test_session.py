"""Tests for shuffle partition tuning, session cloning and concurrent execution."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.session import (
    MAX_SHUFFLE_PARTITIONS,
    run_concurrently,
    clone_session,
    tune_shuffle_partitions,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(spark):
    def get_tuned_partition_count(source_bytes, configured_partitions=None):
        session = spark.newSession()
        session.conf.unset(SHUFFLE_PARTITIONS_KEY)
        if configured_partitions:
            session.conf.set(SHUFFLE_PARTITIONS_KEY, configured_partitions)
        tune_shuffle_partitions(session, source_bytes)
        return int(session.conf.get(SHUFFLE_PARTITIONS_KEY))

    assert get_tuned_partition_count(1000) == spark.sparkContext.defaultParallelism
    assert get_tuned_partition_count(1 << 40) == 16_384
    assert get_tuned_partition_count(100 << 40) == MAX_SHUFFLE_PARTITIONS
    assert get_tuned_partition_count(100 << 40, configured_partitions=50) == 50


def test_clone_session_supports_reused_session_with_modified_config(spark, tmp_path):
    reused_session = spark.newSession()
    # Mimic how the builder applies its config to an existing session.
    reused_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    reused_session.conf.set("tallyhouse.test", "inherited")
    cloned_session = clone_session(reused_session, {SHUFFLE_PARTITIONS_KEY: 3})
    assert (
        cloned_session.conf.get("tallyhouse.test"),
        cloned_session.conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == ("inherited", "3")
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        clone_session(reused_session, {"spark.checkpoint.dir": str(tmp_path)})


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tallyhouse.test", "inherited")
    assert run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("tallyhouse.test")
    ) == [
        3,
        "inherited",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
