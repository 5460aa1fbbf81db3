"""Tests for analysis, trend, usage and profile jobs using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from tallyhouse.registry import get_all_jobs
from tallyhouse.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, append_source_file

MONDAYS = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(7)]


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that appends rows to a source table, filling unspecified columns with nulls."""

    def write_rows(table: str, columns: str, *rows: tuple) -> None:
        schema_columns = StructType.fromDDL(SCHEMAS[table]).names
        append_source_file(
            tmp_path,
            table,
            [
                list(map(dict(zip(columns.split(), row)).get, schema_columns))
                for row in rows
            ],
        )

    return write_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **options: get_all_jobs()[job_name](
        spark, str(tmp_path), **options
    )


def test_weekly_growth_skips_gaps_and_zero_baselines_and_labels_after_rounding(
    given, run
):
    given("dim_region", "region_id region_name", (1, None))
    revenue = {0: -200.0, 1: 100.0, 3: 109.95, 4: 0.0, 5: 50.0, 6: 44.98}
    given(
        "fact_sales",
        "region_id order_date net_revenue",
        *((1, MONDAYS[week], revenue[week]) for week in revenue)
    )
    assert_rows_equal(
        run("weekly_growth"),
        [
            (MONDAYS[1], None, 100.0, -200.0, -150.0, "Significant Decline"),
            (MONDAYS[3], None, 110.0, 100.0, 10.0, "Strong Growth"),
            (MONDAYS[4], None, 0.0, 110.0, -100.0, "Significant Decline"),
            (MONDAYS[6], None, 45.0, 50.0, -10.0, "Slight Decline"),
        ],
    )


def test_weekly_top_region_keeps_only_exact_ties(given, run):
    given("dim_region", "region_id region_name", (1, "East"), (2, "West"))
    sunday = MONDAYS[1] - timedelta(1)
    sales = [
        (1, MONDAYS[0], 2.5),
        (2, sunday, 2.5),
        (9, sunday, 99.0),
        (1, MONDAYS[1], 7.01),
        (2, MONDAYS[1], 7.02),
    ]
    given("fact_sales", "region_id order_date net_revenue", *sales)
    expected = [
        (MONDAYS[0], "East", 3.0),
        (MONDAYS[0], "West", 3.0),
        (MONDAYS[1], "West", 7.0),
    ]
    assert_rows_equal(run("weekly_top_region"), expected)


def test_top_n_breaks_ties_by_ascending_name_or_key(given, run):
    given(
        "customer",
        "c_custkey c_mktsegment",
        (1, None),
        (2, "TOOLS"),
        (3, "CARS"),
        (4, "FOOD"),
    )
    day = datetime(1997, 12, 31, 23)
    orders = [
        (11, 1, 5.0, day),
        (12, 2, 5.0, day),
        (13, 3, 5.0, day),
        (14, 4, 8.0, day),
        (15, 4, None, day),
    ]
    given(
        "orders",
        "o_orderkey o_custkey o_totalprice o_orderdate",
        *orders,
        (16, 99, 100.0, day)
    )
    assert_rows_equal(
        run("top_segments_of_year"),
        [("FOOD", 2, 8.0, 1), ("CARS", 1, 5.0, 2), ("TOOLS", 1, 5.0, 2)],
    )
    assert_rows_equal(
        run("top_orders_with_customer", count=2).select("place", "order_id"),
        [(1, 14), (2, 11)],
    )


def test_nation_without_customers_produces_one_row(given, run):
    given("nation", "n_nationkey n_name", (1, "PERU"), (2, "KENYA"))
    given("raw_customers", "c_custkey c_nationkey", (1, 1), (2, 1), (3, None), (4, 77))
    assert_rows_equal(run("nation_customer_counts"), [("PERU", 2, 2), ("KENYA", 1, 0)])


def test_most_viewed_uses_inclusive_30_day_lookback_and_sorts_nulls_last_in_ties(
    given, run
):
    def make_view_event(days_ago, dashboard_id, email):
        return (
            date.today() - timedelta(days_ago),
            "getDashboard",
            [("dashboard_id", dashboard_id)],
            (email,),
        )

    events = [
        make_view_event(28, "b", "x"),
        make_view_event(0, "b", "x"),
        make_view_event(0, None, None),
        make_view_event(-1, None, "y"),
        make_view_event(33, "a", "x"),
    ]
    given("audit_log", "event_date action_name request_params user_identity", *events)
    assert_rows_equal(run("audit_most_viewed"), [(1, "b", 2, 1), (2, None, 2, 1)])
    boundary_df = run("audit_most_viewed", as_of=date.today() - timedelta(3))
    assert_rows_equal(boundary_df, [(1, "b", 2, 1), (2, None, 2, 1), (3, "a", 1, 1)])


def test_query_metrics_ignore_negative_and_non_integer_values(given, run):
    request_params = [
        {
            "status": "Failed",
            "duration_ms": "10",
            "files_total": "8",
            "files_pruned": "2",
        },
        {"status": "failed", "duration_ms": "-5", "files_total": "100"},
        {"duration_ms": "005", "files_total": "1.0", "files_pruned": "1"},
    ]
    given(
        "audit_log",
        "action_name request_params",
        *(("runQuery", list(params.items())) for params in request_params)
    )
    assert_rows_equal(run("audit_query_history"), [(None, 3, 1, 15, 7.5, 10, 25.0)])


def test_profiles_are_stored_nested_with_empty_array_for_missing_categories(
    given, run, warehouse
):
    orders = [
        (1, 7, "b", "web", MONDAYS[0]),
        (1, 7, "b", "app", None),
        (1, 8, "B", None, MONDAYS[2]),
    ]
    columns = "customer_id order_id product_category channel order_date"
    given(
        "order_history",
        columns,
        *orders,
        (2, 9, None, None, None),
        (None, 10, "c", "web", None)
    )
    assert_rows_equal(
        run("profiles_nested_build", warehouse=warehouse).select(
            "customer_id", "position", "category"
        ),
        [(1, 1, "B"), (1, 2, "b"), (2, None, None)],
    )
    assert sorted(warehouse.read("shopper_profiles").collect()) == [
        (1, ("b", "app"), (2, MONDAYS[0], MONDAYS[2]), ["B", "b"]),
        (2, (None, None), (1, None, None), []),
    ]
