"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from datetime import timedelta

import pytest
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import batches, jobs
from tallyhouse.streaming.orders import RegionalSummaryStream, SilverOrderStream
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, append_source_file

TABLES = generate_edge_case_tables(seed=4)

parametrize_streaming_jobs = pytest.mark.parametrize(
    ("job", "source", "failing_table", "options"),
    [
        (jobs.stream_silver_orders, "raw_orders", "streamed_silver_orders", {}),
        (
            jobs.stream_regional_summary,
            "order_history",
            "streamed_regional_summary",
            {"at_most_every": timedelta(0)},
        ),
        (jobs.stream_event_routing, "raw_events", "signup_events", {}),
        (jobs.stream_dashboard_usage, "audit_log", "dashboard_visits", {}),
    ],
)


def test_backlog_is_processed_one_file_per_batch_with_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    source_batches = [
        TABLES["raw_orders"][:30],
        TABLES["raw_orders"][20:60],
        TABLES["raw_orders"][:30],
    ]
    for rows in source_batches:
        append_source_file(tmp_path, "raw_orders", rows)
    order_stream = SilverOrderStream(
        warehouse, stream_table(spark, str(tmp_path), "raw_orders", max_batch_bytes=1)
    )
    order_stream.start().awaitTermination()
    assert (
        order_stream.bronze.properties["batch"][1] == 2
        and len(order_stream.bronze.read().inputFiles()) == 2
    )
    assert_rows_equal(
        order_stream.bronze.read(), [row for rows in source_batches for row in rows]
    )
    assert_rows_equal(
        order_stream.read(), {row[:-1] for row in TABLES["raw_orders"][:60]}
    )


def test_event_routing_parses_known_events_and_stores_others_raw(
    spark, warehouse, tmp_path
):
    # Synthetic events; the last payload is intentionally truncated.
    events = [
        (1, "signup", None, '{"source": "ad"}'),
        (2, "logout", None, "{}"),
        (3, "signup", None, '{"plan'),
    ]
    append_source_file(tmp_path, "raw_events", events)
    jobs.stream_event_routing(spark, str(tmp_path), warehouse=warehouse)
    assert_rows_equal(
        warehouse.stored("signup_events").read().select("event_id", "plan", "source"),
        [(1, None, "ad")],
    )
    raw_columns = ["event_id", "event_type", "event_timestamp", "payload"]
    assert_rows_equal(
        warehouse.stored("other_events").read().select(raw_columns), events[1:2]
    )
    assert_rows_equal(
        warehouse.stored("quarantine_events").read().select(raw_columns), events[2:]
    )


def test_summary_refresh_requires_elapsed_interval_and_new_rows(
    spark, warehouse, tmp_path
):
    def run_and_count_orders(**options):
        summary_df = jobs.stream_regional_summary(
            spark, str(tmp_path), warehouse=warehouse, **options
        )
        return sum(row.total_orders for row in summary_df.collect())

    append_source_file(tmp_path, "order_history", TABLES["order_history"][:10])
    assert run_and_count_orders() == 10
    append_source_file(tmp_path, "order_history", TABLES["order_history"][:5])
    assert run_and_count_orders() == 10
    assert run_and_count_orders(at_most_every=timedelta(0)) == 15
    append_source_file(tmp_path, "order_history", [])
    assert run_and_count_orders(at_most_every=timedelta(0)) == 15
    assert warehouse.stored("streamed_regional_summary").properties["batch"][1] == 1
    assert warehouse.read("streamed_regional_summary").selectExpr(
        "sum(total_orders)"
    ).first() == (15,)


def test_running_summary_stream_processes_new_files(spark, warehouse, tmp_path):
    append_source_file(tmp_path, "order_history", TABLES["order_history"][:10])
    source_df = stream_table(spark, str(tmp_path), "order_history")
    summary_stream = RegionalSummaryStream(
        warehouse, source_df, at_most_every=timedelta(milliseconds=200)
    )
    query = summary_stream.start()
    try:
        query.processAllAvailable()
        append_source_file(tmp_path, "order_history", TABLES["order_history"][:5])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(row.total_orders for row in summary_stream.view.read().collect()) == 15
