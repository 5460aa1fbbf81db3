"""Test lineage, term matching and data profiling against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest

from tallyhouse.discovery import jobs, lineage, profiles
from tallyhouse.discovery.matching import match_terms
from tallyhouse.operators.fuzzy import edit_distance_join
from tallyhouse.operators.graph import compute_all_pairs_distances, join_paths
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    to_multiset,
    connect_duckdb,
    get_executed_plan,
    get_largest_partition_share,
)
from tests.synthetic import generate_sales


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def find_best_match(term, candidates, aliases):
    normalized_term = term.strip(" ").lower()
    scored = [
        (edit_distance(normalized_term, value.strip(" ").lower()), column, value)
        for column, value in candidates
    ]
    distance, column, value = min(scored)
    alias_matches = sorted(
        candidate
        for candidate in candidates
        if candidate[1] == aliases.get(normalized_term)
    )
    if distance == 0:
        return "exact", column, value, 0
    if alias_matches:
        return "alias", *alias_matches[0], None
    return (
        ("spelling", column, value, distance)
        if distance <= 2
        else ("none", None, None, None)
    )


def test_all_pairs_distances_match_breadth_first_search(frame):
    rng = Random(0)
    cycle_edges = [(node, (node + 1) % 19) for node in range(19)]
    edges = (
        cycle_edges
        + [(rng.randrange(15, 45), rng.randrange(19, 45)) for _ in range(50)]
        + [(3, 3), (None, 1)]
    )
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    expected = []
    for start in range(45):
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {target for node in frontier for target in successors[node]}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            expected += [(start, node, depth) for node in frontier]
    assert_rows_equal(
        compute_all_pairs_distances(frame("source INT, target INT", *edges)), expected
    )


def test_join_paths_avoids_partition_skew_on_hub_node(spark):
    incoming_df, outgoing_df = (
        spark.range(200).selectExpr(f"id AS {endpoint}", "-1 AS via")
        for endpoint in ("source", "target")
    )
    paths_df = join_paths(incoming_df, outgoing_df, tile_edges=20)
    assert paths_df.count() == paths_df.distinct().count() == 200 * 200
    assert get_largest_partition_share(paths_df) < 0.25


def test_table_graph_keeps_cycles_and_flags_column_lineage(frame):
    upstream_edges = [
        ("mid", "k", "top", "ref", 1, True),
        ("mid", None, "top", "ref", 1, False),
        ("top", "x", "top", "y", 1, False),
        ("raw", "id", "mid", "k", 2, True),
        ("raw", "id", "mid", "other", 2, False),
        ("top", "y", "raw", None, 3, False),
    ]
    other_edges = [
        ("top", "ref", "report", "ref"),
        (None, None, "raw", "id"),
        ("mid", "k", "top", "ref"),
    ]
    schema = ", ".join(
        f"{name} STRING" for name in [*lineage.COLUMN_EDGE_FIELDS, "producer"]
    )
    edges_df = frame(
        schema,
        *((*edge[:4], "a") for edge in upstream_edges),
        *((*edge, "b") for edge in other_edges),
    )
    assert lineage.find_table_with_most_sources(edges_df) == "mid"
    assert_rows_equal(
        lineage.build_table_graph(edges_df, "top", "ref"),
        [(*edge, "a") for edge in upstream_edges],
    )
    assert lineage.build_table_graph(edges_df, "unknown", "ref").isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_finds_upstream_and_downstream_tables(frame, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    edges_df = frame(
        "source_table STRING, target_table STRING, producer STRING",
        ("raw", "clean", "load"),
        ("raw", "gold", "shortcut"),
        ("clean", "gold", "aggregate"),
        ("gold", "report", None),
        ("report", "raw", "feedback"),
        (None, "raw", "upload"),
    )
    downstream = [("clean", 1, "load"), ("gold", 1, "shortcut"), ("report", 2, None)]
    assert_rows_equal(lineage.find_downstream_tables(edges_df, "raw"), downstream)
    upstream = [("gold", 1, None), ("clean", 2, "aggregate"), ("raw", 2, "shortcut")]
    assert_rows_equal(lineage.find_upstream_tables(edges_df, "report"), upstream)
    assert_rows_equal(lineage.find_downstream_tables(edges_df, "unknown"), [])


def test_downstream_lineage_traverses_long_chain_with_back_edges(frame):
    forward_edges = [
        (f"t{step}", f"t{step + 1}", f"job {step + 1}") for step in range(9)
    ]
    back_edges = [(f"t{step}", f"t{step // 2}", "a feedback job") for step in range(9)]
    edges_df = frame(
        "source_table STRING, target_table STRING, producer STRING",
        *forward_edges,
        *back_edges,
    )
    assert_rows_equal(
        lineage.find_downstream_tables(edges_df, "t0"),
        [(f"t{step}", step, f"job {step}") for step in range(1, 10)],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_distance(frame, max_distance):
    rng = Random(max_distance)
    words = {
        "".join(letters)
        for length in range(5)
        for letters in product("a🙂", repeat=length)
    }
    words |= {"".join(rng.choices("abé", k=rng.randrange(3, 10))) for _ in range(150)}
    words_df = frame("word STRING", *[(word,) for word in words])
    all_pairs = [
        (left, right, edit_distance(left, right))
        for left, right in product(words, words)
    ]
    pairs_df = edit_distance_join(
        words_df.toDF("term"), words_df.toDF("candidate"), max_distance
    )
    assert_rows_equal(pairs_df, [pair for pair in all_pairs if pair[2] <= max_distance])


def test_term_matching_prefers_exact_then_alias_then_spelling(frame):
    candidates = [
        ("segment", "Corporate"),
        ("segment", " corporate"),
        ("segment", "b2c"),
        ("region", "West"),
    ]
    candidates += [("category", "Vest"), ("region", "Côte"), ("category", "Toys")]
    aliases = {"b2b": "Corporate", "clothes": "Clothing", "toys": "West"}
    terms = [
        " CORPORATE ",
        "B2B",
        "clothes",
        "toys",
        "best",
        "wst",
        "cote",
        "corprt",
        "",
        "it's",
    ]
    candidates_df = frame("column_name STRING, value STRING", *candidates)
    matches_df = match_terms(
        frame("term STRING", *[(term,) for term in terms]), candidates_df, aliases
    )
    assert_rows_equal(
        matches_df,
        [(term, *find_best_match(term, candidates, aliases)) for term in terms],
    )


def test_entity_match_job_matches_brute_force(spark, sample_tables):
    connection = connect_duckdb(sample_tables)
    candidates = [
        (column, value)
        for table, [column] in jobs.ENTITY_COLUMNS.items()
        for (value,) in connection.sql(
            f"SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL"
        ).fetchall()
    ]
    lookup_counts = connection.sql(
        """SELECT request_params['term'] AS term, count(*) FROM audit_log
        WHERE action_name = 'lookUpTerm' AND term IS NOT NULL GROUP BY term"""
    )
    expected = [
        (term, count, *find_best_match(term, candidates, jobs.ENTITY_ALIASES))
        for term, count in lookup_counts.fetchall()
    ]
    assert expected
    assert_rows_equal(jobs.profile_entity_match(spark, sample_tables), expected)


def test_profiling_supports_arbitrary_column_names_and_types(frame):
    df = frame(
        "`unit price` DOUBLE, n INT, tags ARRAY<STRING>, value STRING",
        (-0.0, 9, ["a"], None),
        (1e7, 10, ["a"], None),
        (0.0, None, [], None),
    )
    assert_rows_equal(
        profiles.profile_columns(df),
        [
            ("unit price", 3, 0, 2, "0.00", "10000000.00"),
            ("n", 3, 1, 2, "9", "10"),
            ("tags", 3, 0, 2, '["a"]', "[]"),
            ("value", 3, 3, 0, None, None),
        ],
    )
    assert_rows_equal(
        profiles.profile_columns_approx(df),
        profiles.profile_columns(df).drop("min_value", "max_value"),
    )


def test_approx_profile_of_empty_table_has_zero_counts(frame):
    assert_rows_equal(profiles.profile_columns_approx(frame("n INT")), [("n", 0, 0, 0)])


def assert_close_to_exact(estimates, df):
    exact_by_column = {
        row.column_name: row for row in profiles.profile_columns(df).collect()
    }
    assert len(estimates) == len(exact_by_column)
    for estimate in estimates:
        exact = exact_by_column[estimate.column_name]
        assert (estimate.row_count, estimate.null_count) == (
            exact.row_count,
            exact.null_count,
        )
        assert estimate.approx_distinct == pytest.approx(
            exact.distinct_count, rel=0.05, abs=2
        )
        assert estimate.approx_distinct <= exact.row_count - exact.null_count


def test_approx_profile_is_accurate_for_high_cardinality_columns(spark):
    sales_df = generate_sales(spark, 300_000, customers=50_000).select(
        "order_id", "customer_id", "net_revenue"
    )
    assert_close_to_exact(profiles.profile_columns_approx(sales_df).collect(), sales_df)


def test_stored_estimates_are_close_to_exact(spark, sample_tables, warehouse):
    jobs.approx_column_stats(spark, sample_tables, warehouse=warehouse)
    stored_stats = warehouse.read("column_statistics").collect()
    for table in ("fact_sales", "order_history"):
        estimates = [row for row in stored_stats if row.table_name == table]
        assert_close_to_exact(estimates, read_table(spark, sample_tables, table))


def test_data_dictionary_search_matches_comments_case_insensitively(
    spark, sample_tables
):
    matches_df = jobs.profile_data_dictionary(
        spark, sample_tables, search="ORDER AMOUNT"
    )
    assert_rows_equal(
        matches_df.select("table_name", "column_name", "position"),
        [("raw_orders", "o_totalprice", 4)],
    )
    assert_rows_equal(
        jobs.profile_data_dictionary(spark, sample_tables, search="no such word"), []
    )


def test_value_dictionary_scans_each_table_once(spark, sample_tables):
    plan = get_executed_plan(jobs.profile_value_dictionary(spark, sample_tables))
    assert plan.count("FileScan") == len(jobs.FILTER_COLUMNS)


def test_preview_is_representative_sample_of_source_rows(spark, sample_tables):
    preview_df = jobs.profile_sample_rows(spark, sample_tables)
    sampled_rows = preview_df.collect()
    all_rows = (
        read_table(spark, sample_tables, "fact_sales")
        .select(preview_df.columns)
        .collect()
    )
    assert len(set(sampled_rows)) == len(sampled_rows) == 1000
    assert to_multiset(sampled_rows) <= to_multiset(all_rows)
    for group_key in (
        lambda row: row.channel,
        lambda row: row.order_date and row.order_date.year,
    ):
        sample_counts = Counter(map(group_key, sampled_rows))
        for value, count in Counter(map(group_key, all_rows)).items():
            assert sample_counts[value] / len(sampled_rows) == pytest.approx(
                count / len(all_rows), abs=0.07
            )
