"""Check that the join operators match plain joins and spread hot keys across partitions."""

import pytest

from tallyhouse.operators.joins import (
    Lookup,
    cross_join_axes,
    find_hot_keys,
    semi_join,
    anti_join,
    full_outer_join,
    star_join,
    build_star_join_query,
    filter_by_key_ranges,
)
from tallyhouse.plans.checkpoints import checkpoint_to_parquet
from tallyhouse.plans.summary import summarize_plan
from tests.support import assert_rows_equal, get_largest_partition_share
from tests.synthetic import generate_sales

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def sales(spark):
    """Return skewed sales: a third share one customer ID, a fifth have a null ID, and some IDs are unmatched."""
    sales_df = generate_sales(spark, 30_000, hot_share=0.42)
    return sales_df.selectExpr(
        "order_id",
        "product_id",
        "IF(order_id % 5 = 0, NULL, customer_id) AS customer_id",
    )


@pytest.fixture
def customers(spark):
    return spark.range(1, 900).selectExpr(
        "int(id) AS customer_id", "concat('customer ', id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    sales, customers, settings, how
):
    settings(NO_BROADCAST_CONF)
    plain_df = sales.join(customers, "customer_id", how)
    salted_df = star_join(sales, [Lookup(customers, "customer_id")], ["order_id"], how)
    assert_rows_equal(salted_df.select(plain_df.columns), plain_df)
    assert get_largest_partition_share(plain_df) > 0.33
    assert get_largest_partition_share(salted_df) < 0.22


def test_broadcasts_only_dimensions_below_threshold(spark, sales, customers, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2000"})
    products_df = spark.range(1, 101).selectExpr("id AS product_id")
    joined_df = star_join(
        sales,
        [Lookup(customers, "customer_id"), Lookup(products_df, "product_id")],
        ["order_id"],
    )
    assert summarize_plan(joined_df).joins == ["BroadcastHashJoin", "SortMergeJoin"]


@pytest.mark.parametrize(
    "key",
    ["concat('o\\'', customer_id)", "date_add(DATE '2020-01-01', int(customer_id))"],
)
def test_salted_join_supports_string_and_date_keys(sales, customers, settings, key):
    settings(NO_BROADCAST_CONF)
    fact_df = sales.selectExpr(f"{key} AS key", "order_id")
    dim_df = customers.selectExpr(f"{key} AS key", "name")
    salted_df = star_join(fact_df, [Lookup(dim_df, "key")], ["order_id"])
    assert_rows_equal(salted_df, fact_df.join(dim_df, "key"))
    assert get_largest_partition_share(salted_df) < 0.22


def test_star_join_query_salts_keys_from_hot_key_table(
    spark, sales, customers, settings
):
    settings(NO_BROADCAST_CONF)
    sales.createOrReplaceTempView("hot_sales")
    customers.createOrReplaceTempView("many_customers")
    lookups = {"customer_id": "SELECT * FROM many_customers"}
    query = build_star_join_query(
        "hot_sales", lookups, ["order_id"], salted={"customer_id": "known_hot"}
    )
    partition_shares = []
    for profiled_df in (sales.limit(0), sales):
        checkpoint_to_parquet(
            find_hot_keys(profiled_df, ["customer_id"])
        ).createOrReplaceTempView("known_hot")
        assert_rows_equal(spark.sql(query), sales.join(customers, "customer_id"))
        partition_shares.append(get_largest_partition_share(spark.sql(query)))
    assert partition_shares[0] > 0.33 and partition_shares[1] < 0.22


def test_find_hot_keys_assigns_salts_only_to_skewed_keys(sales):
    [hot_key] = find_hot_keys(sales.dropna(), ["customer_id", "order_id"]).collect()
    assert (hot_key.key_column, hot_key.salts) == ("customer_id", 64)


@pytest.mark.parametrize("session_settings", [{}, NO_BROADCAST_CONF])
def test_semi_and_anti_joins_are_complementary_and_null_safe(
    frame, settings, session_settings
):
    settings(session_settings)
    left_df = frame(
        "a INT, `b c` STRING", (1, "x"), (1, "x"), (1, None), (None, None), (2, "x")
    )
    right_df = frame("a INT, `b c` STRING", (1, "x"), (1, "x"), (None, None))
    assert_rows_equal(
        semi_join(left_df, right_df, ["a", "b c"]), [(1, "x"), (1, "x"), (None, None)]
    )
    assert_rows_equal(anti_join(left_df, right_df, ["a", "b c"]), [(1, None), (2, "x")])


@pytest.mark.parametrize(
    ("batch", "kept"),
    [([2, 4], [2, 3, 4]), ([5, None], [5, None]), ([None], [None]), ([], [])],
)
def test_key_range_filter_preserves_all_candidate_matches(frame, batch, kept):
    def build_df(keys):
        return frame("k INT, name STRING", *[(key, "a") for key in keys])

    assert_rows_equal(
        filter_by_key_ranges(
            build_df([1, 2, 3, 4, 5, None]), build_df(batch), ["k", "name"]
        ),
        build_df(kept),
    )


def test_late_arriving_row_widens_key_range_only_in_its_partition(spark, frame):
    target_df = spark.range(30).selectExpr("id", "id DIV 10 AS month")
    batch = [(3, 0), (27, 2), (28, 2)]
    assert_rows_equal(
        filter_by_key_ranges(
            target_df, frame("id BIGINT, month BIGINT", *batch), ["id"], per=["month"]
        ),
        batch,
    )


def test_full_outer_join_distinguishes_missing_rows_from_all_null_rows(frame):
    old_df = frame("k INT, v INT", (None, None), (1, 5))
    new_df = frame("k INT, v INT", (None, 7), (2, None))
    joined_df = full_outer_join(["k"], old=old_df, new=new_df)
    assert_rows_equal(
        joined_df,
        [(None, (None, None), (None, 7)), (1, (1, 5), None), (2, None, (2, None))],
    )


def test_cross_join_axes_returns_each_combination_once_without_broadcast(
    spark, settings
):
    settings(NO_BROADCAST_CONF)
    grid_df = cross_join_axes(
        spark.range(40).toDF("row"), spark.range(3).toDF("column")
    )
    assert_rows_equal(
        grid_df, [(row, column) for row in range(40) for column in range(3)]
    )
    assert summarize_plan(grid_df).joins == ["SortMergeJoin"]
