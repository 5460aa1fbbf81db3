"""Tests for ranking, top-N, shared-scan aggregation, time series and sampling against reference results."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, desc, lit, nullif, rank

from tallyhouse.operators import sampling
from tallyhouse.operators.aggregates import (
    Grouping,
    summarize_at_grains,
    summarize,
    summarize_groupings,
)
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.ranking import (
    deduplicate_by_key,
    qualify,
    build_rank_query,
    top_n_with_lookup,
    top_n_per_group,
)
from tallyhouse.operators.series import TimeSeries
from tallyhouse.plans.summary import summarize_plan
from tests.support import assert_rows_equal, to_multiset
from tests.synthetic import generate_sales


def test_distributed_rank_matches_window_rank(spark, frame):
    rng = Random(0)
    amounts = [
        Decimal(rng.randint(-(10**digits), 10**digits)) / 100
        for digits in range(1, 26)
        for _ in range(20)
    ]
    # Add values that are indistinguishable at double precision, plus many tied values.
    amounts += [Decimal(10**20) + Decimal(step) / 100 for step in range(5)] + [
        Decimal(0),
        None,
    ] * 100
    frame(
        "amount DECIMAL(38, 2)", *[(amount,) for amount in amounts]
    ).createOrReplaceTempView("amounts")
    expected = spark.sql(
        "SELECT amount, rank() OVER (ORDER BY amount DESC NULLS LAST) FROM amounts"
    )
    assert_rows_equal(
        spark.sql(build_rank_query("SELECT * FROM amounts", "amount", "place")),
        expected,
    )


@pytest.mark.parametrize("threshold", ["1000", "-1"])
@pytest.mark.parametrize("keep_ties", [False, True])
def test_top_n_per_group_with_and_without_window_group_limit(
    spark, settings, threshold, keep_ties
):
    sales = generate_sales(spark, 3000, customers=20, hot_share=0.33).select(
        "customer_id", "order_id", "product_id"
    )
    order_by = ["product_id"] if keep_ties else ["product_id", "order_id"]
    ranked_df = sales.withColumn(
        "place", rank().over(Window.partitionBy("customer_id").orderBy(*order_by))
    )
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    assert_rows_equal(
        top_n_per_group(sales, ["customer_id"], order_by, 3, keep_ties),
        ranked_df.where("place <= 3"),
    )


def test_window_group_limit_runs_before_shuffle(spark):
    operators = summarize_plan(
        deduplicate_by_key(generate_sales(spark, 100), ["customer_id"], ["order_id"])
    ).operators
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_deduplication_keeps_whole_rows_and_is_idempotent(frame):
    messages = frame(
        "id INT, sensor STRING, value INT",
        (2, "a", 5),
        (1, "a", None),
        (4, None, 1),
        (3, None, 2),
    )
    deduplicated_df = deduplicate_by_key(messages, ["sensor"], ["id"])
    assert_rows_equal(deduplicated_df, [(1, "a", None), (3, None, 2)])
    assert_rows_equal(
        deduplicate_by_key(deduplicated_df, ["sensor"], ["id"]), deduplicated_df
    )


def test_qualify_filters_on_window_expression_without_adding_columns(frame):
    df = frame("k INT, v INT", (1, 1), (1, 3), (2, 5))
    assert_rows_equal(
        qualify(df, col("v") > avg("v").over(Window.partitionBy("k"))), [(1, 3)]
    )


@pytest.mark.parametrize(("known", "best"), [(1000, [999, 998]), (100, [99, 98])])
def test_top_n_with_lookup_searches_past_unmatched_candidates(
    spark, settings, known, best
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    top_df = top_n_with_lookup(
        spark.range(1000), Lookup(spark.range(known), "id"), 2, [desc("id")], ["id"]
    )
    assert [tuple(row) for row in top_df.collect()] == list(enumerate(best, 1))


def test_single_scan_groupings_match_separate_aggregations(spark):
    sales = generate_sales(spark, 2000).withColumn(
        "channel", nullif("channel", lit("phone"))
    )
    sales_measures = {"n": "count(*)", "units": "sum(quantity)"}
    customer_measures = {"n": "count(DISTINCT customer_id)"}
    groupings = [
        Grouping({"channel": "channel"}, sales_measures),
        Grouping(
            {"channel": "channel", "year": "year(order_date)"},
            customer_measures,
            col("region_id") < 4,
        ),
        Grouping({"region": "region_id"}, {}, col("channel") == "online"),
        Grouping({}, customer_measures),
        Grouping({}, sales_measures, col("region_id") < 0),
    ]
    for grouping, actual in zip(
        groupings, summarize_groupings(sales, groupings), strict=True
    ):
        filtered_df = sales if grouping.where is None else sales.where(grouping.where)
        expected = summarize(filtered_df, grouping.keys, **grouping.measures)
        assert actual.dtypes == expected.dtypes
        assert_rows_equal(actual, expected)


def test_ratio_is_evaluated_only_for_its_own_grouping(frame):
    df = frame("k INT, n INT", (1, 0), (2, 4))
    overall = Grouping({}, {"ratio": "2 / sum(n)"})
    per_key = Grouping({"k": "k"}, {"n": "sum(n)"})
    assert [
        to_multiset(result) for result in summarize_groupings(df, [overall, per_key])
    ] == [to_multiset([(0.5,)]), to_multiset(df)]


def test_grand_total_is_returned_for_empty_input(frame):
    assert_rows_equal(
        summarize_at_grains(
            frame("k INT"), {"key": {"k": "k"}, "total": {}}, {"n": "count(*)"}
        ),
        [("total", None, 0)],
    )


def test_time_series_uses_row_based_windows_across_date_gaps(frame):
    amounts = {1: "0.00", 2: "0.01", 20: "-4.00", 21: "1.00"}
    daily_rows = [
        (date(2024, 1, day), Decimal(amount)) for day, amount in amounts.items()
    ]
    series = TimeSeries("amount", "day")
    metrics_df = frame("day DATE, amount DECIMAL(18, 2)", *daily_rows).selectExpr(
        series.rolling_mean(2),
        series.running_total(),
        series.growth_pct(),
        series.gap_to_mean(),
    )
    assert [
        [None if value is None else str(value) for value in row]
        for row in metrics_df.collect()
    ] == [
        ["0.00", "0.00", None, "0.75"],
        ["0.01", "0.01", None, "0.76"],
        ["-2.00", "-3.99", "-40100.0", "-3.25"],
        ["-1.50", "-2.99", "-125.0", "1.75"],
    ]


def test_sampling_depends_only_on_seed(spark, monkeypatch):
    df = spark.range(5000)
    sample = to_multiset(sampling.sample_rows(df, ["id"], 100, seed=1))
    assert len(sample) == 100
    assert (
        to_multiset(sampling.sample_rows(df.repartition(7), ["id"], 100, seed=1))
        == sample
    )
    assert to_multiset(sampling.sample_rows(df, ["id"], 100, seed=2)) != sample
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", 0.05)
    assert to_multiset(sampling.sample_rows(df, ["id"], 100, seed=1)) == sample


def test_sampling_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    assert_rows_equal(
        sampling.sample_rows(spark.range(5), ["id"], 100, seed=1), spark.range(5)
    )
