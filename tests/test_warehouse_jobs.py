"""Tests for the output tables, catalog comments, logging and reruns of medallion and mart jobs."""

import logging
from datetime import UTC, datetime, timedelta, timezone

import pytest

from tallyhouse.functions.money import total
from tallyhouse.marts import jobs as marts
from tallyhouse.marts import sales_views
from tallyhouse.marts.star import REVENUE, STAR_TABLES, SalesStar
from tallyhouse.medallion import jobs as medallion
from tallyhouse.medallion import layers
from tallyhouse.operators.aggregates import summarize
from tallyhouse.registry import get_equivalent_sql
from tallyhouse.sources.steps import ResumeError
from tallyhouse.views.incremental import IncrementalView
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    to_multiset,
    append_source_file,
    connect_duckdb,
)


def test_rerun_with_duplicate_input_changes_only_bronze(
    spark, warehouse, tmp_path, caplog
):
    tables = generate_edge_case_tables(seed=5)
    for name in medallion.FEEDS:
        append_source_file(tmp_path, name, tables[name])
    first_result = to_multiset(
        medallion.medallion_daily_revenue(spark, str(tmp_path), warehouse=warehouse)
    )
    append_source_file(tmp_path, "raw_orders", tables["raw_orders"])
    with caplog.at_level(logging.INFO, "tallyhouse"):
        assert (
            to_multiset(
                medallion.medallion_daily_revenue(
                    spark, str(tmp_path), warehouse=warehouse
                )
            )
            == first_result
        )

    assert_rows_equal(warehouse.read("bronze_raw_orders"), tables["raw_orders"] * 2)
    order_versions = {row[:-1] for row in tables["raw_orders"]}
    order_ids = {row[0] for row in order_versions}
    assert (
        f"silver_orders holds {len(order_versions)} rows for {len(order_ids)} order ids"
        in caplog.messages
    )
    gold_table = warehouse.qualified("gold_daily_revenue")
    assert spark.catalog.getTable(gold_table).description
    assert all(column.description for column in spark.catalog.listColumns(gold_table))


def test_incremental_load_recovers_idempotently_and_rejects_late_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_job():
        return medallion.medallion_incremental_load(
            spark, str(tmp_path), warehouse=warehouse
        )

    tables = generate_edge_case_tables(seed=5)
    for name in medallion.FEEDS:
        append_source_file(tmp_path, name, tables[name])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IncrementalView, "fold", lambda *_: 1 / 0)
        run_job()
    assert (
        warehouse.read("loaded_daily_revenue").isEmpty()
        and not warehouse.read("loaded_silver_orders").isEmpty()
    )

    expected = (
        connect_duckdb(tmp_path)
        .sql(get_equivalent_sql(medallion.medallion_incremental_load))
        .fetchall()
    )
    for _ in range(2):
        assert_rows_equal(run_job(), expected)
    assert_rows_equal(warehouse.read("loaded_bronze_orders"), tables["raw_orders"])
    expected_order_counts = [
        (row[2], row[6]) for row in expected if row[0] == "customer_spending"
    ]
    assert_rows_equal(
        warehouse.read("loaded_customer_spending").select("customer_id", "order_count"),
        expected_order_counts,
    )
    append_source_file(tmp_path, "raw_orders", tables["raw_orders"][:1])
    with pytest.raises(ResumeError):
        run_job()


def test_bronze_orders_have_current_ingestion_timestamp(spark, sample_tables):
    [(ingested_at,)] = (
        medallion.bronze_order_landing(spark, sample_tables)
        .select("_ingested_at")
        .distinct()
        .collect()
    )
    assert abs(ingested_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


def test_ingestion_timestamp_is_utc_regardless_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    [(ingested_at,)] = (
        layers.add_ingestion_timestamp(spark.range(20))
        .select("_ingested_at")
        .distinct()
        .collect()
    )
    assert abs(ingested_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )
    explicit_timestamp = datetime(2025, 1, 2, 6, tzinfo=timezone(timedelta(hours=2)))
    assert layers.add_ingestion_timestamp(spark.range(1), explicit_timestamp).first()[
        "_ingested_at"
    ] == datetime(2025, 1, 2, 4)


def test_sensor_deduplication_logs_row_counts(spark, tmp_path, caplog):
    append_source_file(
        tmp_path,
        "sensor_readings",
        [(key, "probe", None, 1.0, 2.0) for key in range(3)],
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        medallion.sensor_dedup(spark, str(tmp_path))
    assert "sensor_readings: 3 rows before deduplication, 1 after" in caplog.messages


def test_revenue_matches_across_star_schema_wide_table_and_flat_view(
    spark, sample_tables, warehouse
):
    def aggregate_revenue(sales):
        keys = ["region", "product_category", "customer_segment"]
        return to_multiset(
            summarize(
                sales.where("order_date IS NOT NULL"),
                keys,
                orders="count(*)",
                revenue=total(REVENUE),
            )
        )

    star_revenue = aggregate_revenue(SalesStar.read(spark, sample_tables).flat())
    assert (
        aggregate_revenue(
            marts.mart_gold_sales(spark, sample_tables, warehouse=warehouse)
        )
        == star_revenue
    )
    assert (
        aggregate_revenue(
            sales_views.save_flat_sales(
                warehouse, *warehouse.attach(sample_tables, *STAR_TABLES)
            )
        )
        == star_revenue
    )


def test_margin_function_registration_is_idempotent_and_preserves_current_database(
    spark, sample_tables, warehouse
):
    first_result, second_result = (
        to_multiset(
            marts.profit_margin_function(spark, sample_tables, warehouse=warehouse)
        )
        for _ in range(2)
    )
    assert (
        first_result
        == second_result
        == to_multiset(warehouse.call(sales_views.MARGIN_FUNCTION))
    )
    assert spark.catalog.currentDatabase() == "default"


def test_region_parameter_is_required_and_safe_from_sql_injection(spark, sample_tables):
    assert marts.region_order_lookup(
        spark, sample_tables, region="West' OR '1' = '1"
    ).isEmpty()
    with pytest.raises(ValueError, match="required"):
        marts.region_order_lookup(spark, sample_tables, region=None)
    with pytest.raises(TypeError, match="required"):
        marts.region_order_lookup(spark, sample_tables)
