"""Check that query plans scale to large tables: predicate pushdown, column pruning and a single fact table scan."""

import pytest

from tallyhouse.plans.summary import summarize_plan
from tallyhouse.registry import get_deterministic_jobs
from tests.support import get_executed_plan, operators_run

JOBS = get_deterministic_jobs()


@pytest.fixture
def result(spark, sample_tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda job_name: JOBS[job_name](spark, sample_tables)


@pytest.mark.parametrize(
    ("job", "table", "pushed", "unread"),
    [
        (
            "star_quarter_revenue",
            "fact_sales",
            "LessThan(order_date,2024-10-01)",
            "net_revenue",
        ),
        (
            "daily_vs_region_average",
            "fact_sales",
            "LessThan(order_date,2024-01-15)",
            "customer_id",
        ),
        ("gold_view_top_products", "fact_sales", "EqualTo(channel,online)", "cost"),
        (
            "dashboard_drill_through",
            "fact_sales",
            "GreaterThanOrEqual(order_date,2024-03-01)",
            "cost",
        ),
        ("region_order_lookup", "dim_region", "EqualTo(region_name,West)", "readers"),
        (
            "metric_b2b_size_tiers",
            "dim_customer",
            "EqualTo(segment,Corporate)",
            "address",
        ),
        (
            "customers_active_in_year",
            "orders",
            "GreaterThanOrEqual(o_orderdate,1997-01-01",
            "o_totalprice",
        ),
        (
            "view_daily_revenue_layered",
            "order_history",
            "EqualTo(status,completed)",
            "customer_email",
        ),
        (
            "audit_most_viewed",
            "audit_log",
            "GreaterThanOrEqual(event_date,2024-11-30)",
            "source_ip_address",
        ),
        (
            "events_purchase_lines",
            "raw_events",
            "EqualTo(event_type,purchase)",
            "event_timestamp",
        ),
        ("profiles_audiences", "dim_customer", "", "street"),
    ],
)
def test_scan_applies_predicate_pushdown_and_column_pruning(
    result, job, table, pushed, unread
):
    [scan] = [
        scan
        for scan in summarize_plan(result(job)).scans
        if f"/{table}.parquet" in scan.location
    ]
    assert pushed in scan.pushed_filters
    assert unread not in scan.read_schema


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("events_page_views", 0),
        ("region_order_lookup", 0),
        ("star_quarter_revenue", 1),
        ("customer_year_comparison", 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(result, job, shuffles):
    assert summarize_plan(result(job)).shuffles == shuffles


def test_product_ranking_scans_sales_once(result):
    scans = [
        line
        for line in get_executed_plan(result("mart_top_products")).splitlines()
        if "FileScan" in line
    ]
    assert sum("fact_sales" in scan for scan in scans) == 1


def test_payload_is_parsed_once_for_all_fields(result):
    assert get_executed_plan(result("events_purchase_lines")).count("transform(") == 1


def test_saved_model_pushes_down_year_filter(result):
    scans = summarize_plan(
        result("metric_saved_model").where("request = 'monthly'")
    ).scans
    assert any(
        "GreaterThanOrEqual(order_date,2024-01-01)" in scan.pushed_filters
        for scan in scans
    )


def test_merge_upsert_uses_hash_aggregate(spark, result):
    with operators_run(spark) as operators:
        result("orders_merge_upsert")
    assert "HashAggregate" in operators and "SortAggregate" not in operators
