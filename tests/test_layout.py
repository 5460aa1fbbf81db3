"""Check that compaction and clustering rewrite files but preserve rows. Small target file sizes simulate large tables."""

import re
from datetime import date, timedelta
from itertools import pairwise
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.selections import Between
from tallyhouse.layout import clustering, jobs, statistics
from tallyhouse.layout.clustering import cluster, clustering_columns, set_clustering
from tallyhouse.layout.compaction import compact, select_compaction_candidates
from tallyhouse.layout.health import Extent, summarize_file_health
from tallyhouse.layout.rewriting import (
    RewriteResult,
    RowsChangedError,
    publish_rewrite,
    have_same_rows,
)
from tallyhouse.plans.summary import summarize_plan
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    to_multiset,
    append_source_file,
    resolve_local_path,
    operators_run,
)
from tests.synthetic import generate_sales


@pytest.fixture
def sales(spark):
    return generate_sales(spark, 40_000, hot_share=0.33).select(
        "order_id", "order_date", "region_id", "customer_id"
    )


@pytest.fixture
def fragmented(sales, warehouse):
    table = warehouse.stored("sales")
    table.append(sales.repartitionByRange(20, "order_date"))
    return table


def get_data_files(table):
    return set(table.read().inputFiles())


def compute_target_file_size(table, file_count):
    return summarize_file_health(table).first().size_bytes // file_count + 1


def compute_file_skip_ratios(table, column, selections):
    """Return the fraction of files that can be skipped for each selection on a column."""
    skip_predicates = [
        statistics.skippable({column: selection}) for selection in selections
    ]
    flags_per_file = (
        statistics.compute_file_statistics(table, [column])
        .select(skip_predicates)
        .collect()
    )
    return [fmean(skip_flags) for skip_flags in zip(*flags_per_file)]


def test_compaction_reaches_target_file_size_and_is_idempotent(sales, fragmented):
    target_bytes = compute_target_file_size(fragmented, 3)
    assert summarize_file_health(fragmented, target_bytes).first().needs_compaction
    result = compact(fragmented, target_bytes=target_bytes)
    assert result.files_removed == 20 and result.files_added in (3, 4)
    assert not summarize_file_health(fragmented, target_bytes).first().needs_compaction
    assert_rows_equal(fragmented.read(), sales)
    compacted_files = get_data_files(fragmented)
    assert compact(fragmented, target_bytes=target_bytes) == RewriteResult()
    assert get_data_files(fragmented) == compacted_files


def test_predicate_limits_compaction_to_matching_directories(sales, warehouse):
    table = warehouse.stored("sales")
    for year, file_count in ((2023, 6), (2024, 4)):
        table.append(sales.where(f"year(order_date) = {year}").repartition(file_count))
    original_files = get_data_files(table)
    assert compact(table, "order_date >= DATE '2024-10-01'") == RewriteResult(4, 1)
    assert len(original_files & get_data_files(table)) == 6
    assert_rows_equal(warehouse.read("sales"), sales)
    assert compact(table, "order_date >= DATE '2024-10-01'") == RewriteResult()


def test_compaction_merges_files_within_partitions(frame, warehouse):
    table = warehouse.stored("parts", partition_by=["part"])
    table.append(frame("part INT, n INT", (1, 1), (2, 2), (None, 3)))
    table.append(frame("part INT, n INT", (1, 4), (None, 5)))
    original_rows = to_multiset(table.read())
    assert compact(table) == RewriteResult(4, 2)
    assert to_multiset(table.read()) == original_rows


@pytest.mark.parametrize(
    ("sizes", "merged"),
    [
        ([1], 0),
        ([1, 1, 100], 2),
        ([1, 100], 2),
        ([60, 100], 0),
        ([64, 64], 0),
        ([63, 63, 63], 3),
    ],
)
def test_compaction_selects_candidates_only_if_file_count_decreases(sizes, merged):
    extents_by_dir = {
        f"load{index}": Extent(1, size) for index, size in enumerate(sizes)
    }
    assert len(select_compaction_candidates(extents_by_dir, 128)) == merged


def test_publish_rewrite_rejects_changed_rows(fragmented):
    original_files = get_data_files(fragmented)
    staged_rewrite = fragmented.stage(fragmented.read().replace(7, 8, "order_id"))
    with pytest.raises(RowsChangedError):
        publish_rewrite(fragmented, fragmented.version.paths, staged_rewrite)
    assert get_data_files(fragmented) == original_files


def test_row_comparison_detects_moved_nulls_and_dropped_duplicates(frame):
    schema = "a INT, b INT, m MAP<STRING, INT>"
    row = (1, None, [("k", 1)])
    swapped_row = (None, 1, [("k", 1)])
    assert have_same_rows(
        frame(schema, row, swapped_row), frame(schema, swapped_row, row)
    )
    assert not have_same_rows(frame(schema, row), frame(schema, swapped_row))
    assert not have_same_rows(frame(schema, row, row), frame(schema, row))


def test_clustering_enables_data_skipping_on_either_column(sales, warehouse):
    table = warehouse.stored("sales")
    table.append(sales.repartition(4))
    weeks = [
        Between(day, day + timedelta(6))
        for day in (date(2023, 1, 2) + timedelta(7 * n) for n in range(104))
    ]
    filters = {"order_date": weeks, "region_id": [[region] for region in range(1, 11)]}
    assert not any(
        ratio
        for column in filters
        for ratio in compute_file_skip_ratios(table, column, filters[column])
    )
    set_clustering(table, ["order_date", "region_id"])
    assert cluster(table, compute_target_file_size(table, 25)) == RewriteResult(4, 25)
    for column, selections in filters.items():
        skip_ratios = compute_file_skip_ratios(table, column, selections)
        # A filter on the boundary between two of the column's five ranges must scan both.
        assert fmean(skip_ratios) > 0.6 and min(skip_ratios) > 0.5
    assert clustering_columns(warehouse.stored("sales")) == ["order_date", "region_id"]
    assert_rows_equal(table.read(), sales)


def test_clustering_spreads_hot_key_across_files(fragmented):
    set_clustering(fragmented, ["customer_id"])
    cluster(fragmented, compute_target_file_size(fragmented, 12))
    assert (
        max(
            row.row_count
            for row in statistics.compute_file_statistics(fragmented, []).collect()
        )
        < 40_000 / 8
    )


@pytest.mark.parametrize("file_count", [1, 2])
def test_clustering_sorts_large_files_in_parallel_without_splitting_them(
    spark, warehouse, monkeypatch, file_count
):
    table, plans = warehouse.stored("readings"), []
    table.append(
        spark.range(2_200_000, numPartitions=4).selectExpr(
            "pmod(xxhash64(id), 1000) AS day"
        )
    )
    original_stage = table.stage

    def record_plan_and_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(df)

    monkeypatch.setattr(table, "stage", record_plan_and_stage)
    set_clustering(table, ["day"])
    assert cluster(table, compute_target_file_size(table, file_count)) == RewriteResult(
        4, file_count
    )
    [sort_exchange] = re.findall(r"Sort \[.*?Exchange ([^\n]*)", plans[0], re.DOTALL)
    sort_task_count = {1: 3, 2: 4}[file_count]
    assert re.match(rf"rangepartitioning\(.*, {sort_task_count}\)", sort_exchange)

    files = resolve_local_path(table.location(*table.version.paths)).glob(
        "part-*.parquet"
    )
    days_per_file = sorted(
        (pq.ParquetFile(file).read()["day"].to_pylist() for file in files), key=min
    )
    assert sum(map(len, days_per_file)) == 2_200_000
    assert all(max(earlier) <= min(later) for earlier, later in pairwise(days_per_file))
    assert (
        sum(
            day > next_day for days in days_per_file for day, next_day in pairwise(days)
        )
        <= sort_task_count - file_count
    )


def test_multi_range_files_support_data_skipping_and_preserve_nulls_and_duplicates(
    sales, warehouse, monkeypatch
):
    table = warehouse.stored("sales")
    source_df = sales.union(sales.where("order_id < 500").replace(3, None, "region_id"))
    table.append(source_df.repartition(4))
    monkeypatch.setattr(
        clustering, "STRETCH_BYTES", compute_target_file_size(table, 75)
    )
    set_clustering(table, ["order_date", "region_id"])
    assert cluster(table, compute_target_file_size(table, 25)) == RewriteResult(4, 25)
    date_selections = [[date(2023, 1, 2) + timedelta(30 * n)] for n in range(24)]
    assert fmean(compute_file_skip_ratios(table, "order_date", date_selections)) > 0.6
    assert (
        fmean(
            compute_file_skip_ratios(
                table, "region_id", [[region] for region in range(1, 11)]
            )
        )
        > 0.6
    )
    assert_rows_equal(table.read(), source_df)


def test_incremental_clustering_rewrites_only_new_or_poorly_clustered_files(
    sales, fragmented
):
    target_bytes = compute_target_file_size(fragmented, 20)
    date_clustered_files = get_data_files(fragmented)
    assert cluster(fragmented, target_bytes) == RewriteResult()
    set_clustering(fragmented, ["order_date"])
    assert cluster(fragmented, target_bytes) == RewriteResult()

    late_df = sales.where("order_id < 500")
    fragmented.append(late_df.repartition(3))
    assert cluster(fragmented, target_bytes).files_removed == 3
    assert date_clustered_files < get_data_files(fragmented)
    assert cluster(fragmented, target_bytes) == RewriteResult()

    set_clustering(fragmented, ["region_id"])
    cluster(fragmented, target_bytes)
    assert date_clustered_files.isdisjoint(get_data_files(fragmented))
    assert (
        fmean(
            compute_file_skip_ratios(
                fragmented, "region_id", [[region] for region in range(1, 11)]
            )
        )
        > 0.8
    )
    assert_rows_equal(fragmented.read(), sales.union(late_df))


def test_statistics_cover_all_files_and_default_to_first_32_columns(spark, warehouse):
    table = warehouse.stored("wide")
    wide_df = spark.range(2, numPartitions=1).selectExpr(
        "array(id) AS list", *(f"id + {n} AS c{n}" for n in range(1, 40))
    )
    table.append(wide_df)
    table.append(wide_df.limit(0))
    stats_df = statistics.compute_file_statistics(table)
    assert [name for name in stats_df.columns if name.startswith("min_")] == [
        f"min_c{n}" for n in range(1, 32)
    ]
    assert_rows_equal(
        stats_df.select("row_count", "min_c31", "max_c31"),
        [(2, 31, 32), (0, None, None)],
    )


def test_string_min_max_statistics_avoid_sort_aggregate(spark, frame, warehouse):
    table = warehouse.stored("regions")
    for regions in (["West", None, "East", "East"], [None]):
        table.append(frame("region STRING", *zip(regions)).coalesce(1))
    with operators_run(spark) as operators:
        stats_df = statistics.compute_file_statistics(table).select(
            "min_region", "max_region", "nulls_region"
        )
        assert_rows_equal(stats_df, [("East", "West", 1), (None, None, 1)])
    assert operators and "SortAggregate" not in operators


def test_data_skipping_job_pushes_filter_down_to_parquet(spark, sample_tables):
    [scan] = summarize_plan(jobs.layout_skipping_revenue(spark, sample_tables)).scans
    assert "GreaterThanOrEqual(order_date,2024-10-01)" in scan.pushed_filters


@pytest.fixture(params=["awkward", "empty"])
def history(request, spark, tmp_path):
    rows = (
        generate_edge_case_tables(seed=3)["order_history"]
        if request.param == "awkward"
        else []
    )
    append_source_file(tmp_path, "order_history", rows)
    return rows


def test_file_health_job_matches_files_on_disk(spark, history, warehouse, tmp_path):
    health_df = jobs.layout_file_health(spark, str(tmp_path), warehouse=warehouse)
    sizes = [
        file.stat().st_size
        for file in resolve_local_path(warehouse.root).rglob("part-*.parquet")
    ]
    avg_size_mib = sum(sizes) / max(len(sizes), 1) / 2**20
    load_batches = {row[-1] for row in history}
    assert_rows_equal(
        health_df,
        [
            (
                "order_history",
                len(load_batches),
                len(history),
                len(sizes),
                sum(sizes),
                avg_size_mib,
                True,
            )
        ],
    )


def test_compaction_job_preserves_totals(spark, history, tmp_path):
    totals = (
        len(history),
        len({row[0] for row in history}),
        sum(row[8] or 0 for row in history) if history else None,
    )
    file_counts = {"before": 3, "after": 1, "again": 1}
    expected = [
        (stage, *totals, count if history else 0)
        for stage, count in file_counts.items()
    ]
    assert_rows_equal(jobs.layout_compact(spark, str(tmp_path)), expected)


def test_incremental_clustering_job_skips_clustered_files_until_columns_change(
    spark, history, tmp_path
):
    runs = sorted(jobs.layout_cluster_incremental(spark, str(tmp_path)).collect())
    expected = [(2, 0), (1, 1), (0, 2), (2, 0)] if history else [(0, 0)] * 4
    assert [(run.files_rewritten, run.files_kept) for run in runs] == expected
    assert {(run.row_count, run.total_revenue) for run in runs[1:]} == {
        (len(history), runs[1].total_revenue)
    }
