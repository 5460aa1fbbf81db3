"""Tests for logical views, materialized views and loads, including idempotency and failure recovery."""

from datetime import date

import pytest

from tallyhouse.functions.dates import month_start
from tallyhouse.loads import exports, restating
from tallyhouse.loads import jobs as load_jobs
from tallyhouse.loads.batches import append_loads, split_last_load
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.merge import Deliveries, MergedTable
from tallyhouse.plans.summary import summarize_plan
from tallyhouse.registry import get_equivalent_sql
from tallyhouse.sources.steps import Load, ResumeError
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.views import jobs, shop, sketched
from tallyhouse.views.incremental import CorrectableView, IncrementalView
from tallyhouse.views.materialized import MaterializedView, refresh_views
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    to_multiset,
    append_source_file,
    connect_duckdb,
    resolve_local_path,
)
from tests.synthetic import generate_sales

ORDERS_SCHEMA = "id INT, status STRING, price INT"


@pytest.fixture
def history(frame):
    return frame(
        SCHEMAS["order_history"], *generate_edge_case_tables(seed=2)["order_history"]
    )


def test_completed_orders_view_is_not_materialized_and_excludes_email(
    spark, sample_tables, warehouse
):
    for _ in range(2):
        jobs.view_daily_revenue_layered(spark, sample_tables, warehouse=warehouse)
    assert "customer_email" not in warehouse.read("completed_orders").columns
    assert (
        spark.newSession()
        .catalog.getTable(warehouse.qualified("completed_daily_revenue"))
        .tableType
        == "VIEW"
    )
    assert not list(resolve_local_path(warehouse.root).rglob("*.parquet"))
    warehouse.drop_view("completed_daily_revenue")
    assert not spark.catalog.tableExists(warehouse.qualified("completed_daily_revenue"))


def test_temporary_view_is_session_scoped(spark, sample_tables):
    jobs.view_temp_top_categories(spark, sample_tables, name="my_categories")
    assert spark.catalog.getTable("my_categories").isTemporary
    assert not spark.newSession().catalog.tableExists("my_categories")


def test_materialized_view_changes_only_on_successful_refresh(spark, warehouse):
    def open_view():
        return MaterializedView(warehouse, "total")

    warehouse.save("numbers", spark.range(3), "Numbers")
    open_view().define(
        f"SELECT sum(IF(id < 0, raise_error('stopped'), id)) AS total FROM {warehouse.qualified('numbers')}"
    )
    warehouse.insert("numbers", spark.range(10, 11))
    assert_rows_equal(open_view().read(), [(3,)])
    open_view().refresh()
    warehouse.insert("numbers", spark.range(-1, 0))
    with pytest.raises(Exception, match="stopped"):
        open_view().refresh()
    assert_rows_equal(open_view().read(), [(13,)])


def test_refresh_follows_dependency_order_and_retries_only_stale_views(
    spark, warehouse, monkeypatch
):
    for table in ("numbers", "others"):
        warehouse.save(table, spark.range(3), "Numbers")
    for name, source in {
        "total": "numbers",
        "doubled": "total",
        "unrelated": "others",
    }.items():
        query = f"SELECT 2 * sum(id) AS id FROM {warehouse.qualified(source)}"
        MaterializedView(warehouse, name).define(query, [source])
    warehouse.insert("numbers", spark.range(10, 11))
    original_refresh = MaterializedView.refresh
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            MaterializedView,
            "refresh",
            lambda view: 1 / 0 if "total" in view.sources else original_refresh(view),
        )
        refresh_views(warehouse)
    assert [
        warehouse.read(name).first().id for name in ("total", "doubled", "unrelated")
    ] == [26, 12, 6]
    assert (refresh_views(warehouse), refresh_views(warehouse)) == (["doubled"], [])
    assert_rows_equal(warehouse.read("doubled"), [(52,)])


def test_late_rows_for_applied_load_are_rejected(history, warehouse):
    table = warehouse.stored("history")
    view = IncrementalView(warehouse.stored("daily"), shop.DAILY_AMOUNTS, history)
    for apply_loads in (
        lambda df: append_loads(table, df),
        lambda df: view.catch_up(df, "load_batch"),
    ):
        apply_loads(history)
        with pytest.raises(ResumeError, match="load 2 was applied with"):
            apply_loads(history.union(history.where("load_batch = 2").limit(1)))
        with pytest.raises(ValueError, match="no load_batch"):
            apply_loads(history.replace(2, None, "load_batch"))


def test_out_of_order_and_replayed_loads_match_full_recompute(history, warehouse):
    def open_view(name):
        return IncrementalView(warehouse.stored(name), shop.DAILY_AMOUNTS, history)

    open_view("at_once").fold(history, Load(0, history.count()))
    for load_id in (10, -1, 10, 2, -1):
        load_df = history.where(history.load_batch == load_id)
        open_view("by_load").fold(load_df, Load(load_id, load_df.count()))
    assert_rows_equal(open_view("by_load").read(), open_view("at_once").read())
    assert open_view("by_load").table.loads == [10, -1, 2]


def test_incremental_job_resumes_without_source_data_for_applied_loads(
    spark, history, warehouse, tmp_path
):
    earlier_rows, latest_rows = (df.collect() for df in split_last_load(history))
    for name, rows in {
        "earlier": earlier_rows,
        "newest": latest_rows,
        "all": earlier_rows + latest_rows,
    }.items():
        append_source_file(tmp_path / name, "order_history", rows)
    jobs.mv_refresh_incremental(spark, str(tmp_path / "earlier"), warehouse=warehouse)
    resumed_df = jobs.mv_refresh_incremental(
        spark, str(tmp_path / "newest"), warehouse=warehouse
    )
    assert_rows_equal(
        resumed_df,
        connect_duckdb(tmp_path / "all")
        .sql(get_equivalent_sql(jobs.mv_refresh_incremental))
        .fetchall(),
    )


def test_rows_conflict_only_when_values_differ_for_same_key_and_timestamp(frame):
    conflicting_rows = [(2, 1, "a"), (2, 1, "a"), (2, 1, None)]
    source_df = frame(
        "id INT, stamp INT, status STRING",
        (1, 1, None),
        (1, 1, None),
        (1, 2, "b"),
        (2, 0, "c"),
        *conflicting_rows,
    )
    deliveries = Deliveries(source_df, ["id"], "stamp")
    assert_rows_equal(deliveries.latest(), [(1, 2, "b"), (2, 0, "c")])
    assert_rows_equal(deliveries.latest("stamp < 2"), [(1, 1, None), (2, 0, "c")])
    assert_rows_equal(deliveries.conflicts(), conflicting_rows)


def test_merge_rewrites_only_affected_files_and_is_idempotent(frame, warehouse):
    orders = MergedTable(warehouse.stored("orders"), ["id"], keys_per_block=10)
    orders.replace(frame(ORDERS_SCHEMA, *[(key, "open", key) for key in range(80)]))
    original_files = set(orders.table.read().inputFiles())
    changes = frame(ORDERS_SCHEMA, (3, None, None), (100, "open", 1))
    orders.merge(changes)
    assert (
        len(original_files) > 1
        and len(original_files - set(orders.table.read().inputFiles())) == 1
    )
    upserted_df = orders.read_with_actions().where("merge_action <> 'kept'")
    assert_rows_equal(
        upserted_df, [(3, None, None, "updated"), (100, "open", 1, "inserted")]
    )

    merged_rows = to_multiset(orders.read())
    orders.merge(changes)
    with pytest.raises(ValueError, match="'id': 5"):
        orders.merge(frame(ORDERS_SCHEMA, (5, "open", 1), (5, "done", 1)))
    assert len(merged_rows) == 81 and to_multiset(orders.read()) == merged_rows


def test_merge_job_quarantines_all_conflicting_records(spark, warehouse, tmp_path):
    raw_orders = generate_edge_case_tables(seed=2)["raw_orders"]
    append_source_file(tmp_path, "raw_orders", raw_orders)
    load_jobs.orders_merge_upsert(spark, str(tmp_path), warehouse=warehouse)
    version_counts = to_multiset((row[0], row[-1]) for row in set(raw_orders))
    conflicts = [row for row in raw_orders if version_counts[row[0], row[-1]] > 1]
    assert conflicts
    assert_rows_equal(warehouse.read("quarantined_orders"), conflicts)


def test_corrections_move_rows_between_groups_when_retried_after_failure(
    frame, warehouse, monkeypatch
):
    orders = MergedTable(warehouse.stored("orders"), ["id"])
    orders.replace(
        frame(
            ORDERS_SCHEMA,
            (1, "open", 90),
            (2, "open", 10),
            (3, None, 5),
            (4, "held", 7),
        )
    )
    measures = {"orders": "count(*)", "dearest": "max(price)"}
    view = CorrectableView(
        warehouse.stored("by_status"), orders, {"status": "status"}, measures
    )
    view.rebuild()
    changes = frame(ORDERS_SCHEMA, (1, "done", 80), (3, "done", 5))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(orders.table, "publish", lambda *_: 1 / 0)
        view.apply(changes)
    for _ in range(2):
        view.apply(changes)
        assert_rows_equal(
            view.read(), [("open", 1, 10), ("done", 2, 80), ("held", 1, 7)]
        )


def test_correction_pushes_down_filters_for_affected_months(frame, warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    orders = MergedTable(warehouse.stored("orders"), ["id"])
    orders.replace(
        frame(
            "id INT, day DATE",
            *[(month, date(2024, month, 9)) for month in range(1, 13)],
        )
    )
    view = CorrectableView(
        warehouse.stored("by_month"),
        orders,
        {"month": month_start("day")},
        {"orders": "count(*)"},
    )
    view.rebuild()
    plan = summarize_plan(view.after(frame("id INT, day DATE", (2, date(2024, 11, 5)))))
    [pushed_filters] = [
        scan.pushed_filters for scan in plan.scans if "/orders/" in scan.location
    ]
    assert all(
        f"GreaterThanOrEqual(day,{start_date})" in pushed_filters
        for start_date in ("2024-02-01", "2024-11-01")
    )


def test_restatement_overwrites_only_affected_months_and_is_idempotent(
    history, warehouse
):
    late_orders = history.where(
        history.order_date.isin(date(2023, 1, 31), date(2024, 3, 1))
    ).limit(5)
    gold = warehouse.stored("gold", partition_by=["order_month"])
    gold.replace(restating.daily_revenue(history, write_no=1))
    unaffected_files = {
        file
        for file in gold.read().inputFiles()
        if "2023-01-01" not in file and "2024-03-01" not in file
    }
    for _ in range(2):
        restating.restate_months(
            gold, history.union(late_orders), late_orders, write_no=2
        )
        assert unaffected_files < set(gold.read().inputFiles())
        assert_rows_equal(
            gold.read().drop("write_no"),
            restating.daily_revenue(history.union(late_orders), 0).drop("write_no"),
        )
        assert_rows_equal(warehouse.read("gold"), gold.read())


def test_restatement_handles_calendar_boundary_dates(frame, warehouse):
    boundary_dates = [date.min, date(1582, 10, 10), date.max]
    orders = frame("order_date DATE", *[(day,) for day in boundary_dates])
    orders = orders.selectExpr(
        "*", "'North' AS region", "1L AS quantity", "2D AS unit_price"
    )
    gold = warehouse.stored("gold", partition_by=["order_month"])
    restating.restate_months(gold, orders, orders, write_no=1)
    assert_rows_equal(
        gold.read_partitions_of(gold.read()).select("order_date"),
        [(day,) for day in boundary_dates],
    )


def test_loads_are_appended_exactly_once_to_separate_files(history, warehouse):
    table = warehouse.stored("history")
    append_loads(table, history.where("load_batch < 10"))
    append_loads(table, history)
    assert table.loads == [-1, 2, 10]
    assert_rows_equal(table.read(), history)
    assert table.read().select(
        "load_batch", "_metadata.file_path"
    ).distinct().count() == len(table.read().inputFiles())


def test_export_overwrites_previous_export(spark, warehouse):
    for count in (5, 2):
        exports.export(
            VersionedFolder(spark, warehouse.path("numbers")), spark.range(count), "tsv"
        )
    assert_rows_equal(
        exports.read_export(VersionedFolder(spark, warehouse.path("numbers"))),
        spark.range(2),
    )


def assert_estimates_close(estimates_df, expected):
    """Assert that keys and order counts match exactly and customer counts (last column) are within tolerance."""
    expected = {tuple(row[:-1]): row[-1] for row in expected}
    assert {
        tuple(row[:-1]): row[-1] for row in estimates_df.collect()
    } == pytest.approx(expected, rel=0.05, abs=2)


def test_merged_sketches_count_returning_customers_once(spark):
    sales = generate_sales(
        spark, 400_000, customers=100_000, regions=3, days=20, hot_share=0.33
    )
    estimates_df = sketched.unique_customers(
        sketched.daily_summary(sales), {"region": {"region_id": "region_id"}}
    )
    exact_counts = summarize(
        sales, ["region_id"], orders="count(*)", customers="count(DISTINCT customer_id)"
    )
    assert_estimates_close(estimates_df.drop("grain"), exact_counts.collect())


@pytest.mark.parametrize(
    "sales",
    [generate_edge_case_tables(seed=2)["fact_sales"], []],
    ids=["awkward", "empty"],
)
def test_unique_customers_are_estimated_at_every_grain(spark, tmp_path, sales):
    append_source_file(tmp_path, "fact_sales", sales)
    exact_counts = connect_duckdb(tmp_path).sql(
        """SELECT ['region_month', 'region', 'total'][1 + grouping(region_id) + grouping(month)], region_id, month,
            count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact_sales)
        GROUP BY ROLLUP (region_id, month)"""
    )
    assert_estimates_close(
        jobs.approx_unique_customers(spark, str(tmp_path)), exact_counts.fetchall()
    )
