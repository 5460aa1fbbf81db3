"""Test metric model definitions, name resolution, joins and display formats."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions.selections import Between
from tallyhouse.metrics.formats import formatted
from tallyhouse.metrics.loading import (
    load_model,
    model_from_yaml,
    sales_model,
    save_model,
)
from tallyhouse.metrics.model import MetricModel
from tallyhouse.metrics.questions import TopNRequest, run_top_n_request
from tallyhouse.metrics.terms import Formula, Term, TermResolutionError
from tallyhouse.plans.summary import summarize_plan
from tests.support import (
    assert_rows_equal,
    get_largest_partition_share,
    get_shuffled_columns,
)
from tests.synthetic import generate_sales

METRIC_DEFINITION_YAML = """
source: tickets
joins:
  - {name: venue, source: venues, on: source.venue_id = venue.venue_id}
  - {name: town, source: "SELECT * FROM {towns}", "on": venue.town = town.name}
dimensions:
  - {name: Day, expr: day}
  - {name: Kind, expr: upper(kind)}
  - {name: Venue Name, expr: venue.name, display_name: Venue, synonyms: [place]}
  - {name: County, expr: town.county, synonyms: [place, venue]}
measures:
  - {name: Takings, expr: SUM(source.price), synonyms: [sales]}
  - {name: Venues, expr: COUNT(DISTINCT venue_id)}
  - {name: Takings per Venue, expr: "try_divide(MEASURE(Takings), agg(`Venues`))"}
filters:
  - {name: Seated, expr: "`Kind` = 'SEAT' AND '`Kind`' <> 'x'"}
defaults:
  period: {field: Day, from: 2024-01-01, through: 2024-12-31}
  top: 1
"""


@pytest.fixture
def frames(frame):
    this_year = date(2024, 5, 1)
    last_year = date(2023, 5, 1)
    return {
        "tickets": frame(
            "venue_id INT, kind STRING, price INT, day DATE",
            (1, "seat", 10, this_year),
            (1, "Seat", 20, this_year),
            (2, "stand", 50, last_year),
            (9, "seat", 7, this_year),
            (None, None, 3, None),
        ),
        "venues": frame(
            "venue_id INT, name STRING, town STRING",
            (1, "Hall", "Ely"),
            (2, "Barn", "Lost"),
        ),
        "towns": frame("name STRING, county STRING", ("Ely", "Fen")),
    }


@pytest.fixture(params=["", "row_key: [price]"], ids=["plain joins", "keyed joins"])
def model(request, spark, frames):
    return model_from_yaml(spark, METRIC_DEFINITION_YAML + request.param, frames)


def test_unmatched_rows_are_preserved_so_totals_match_across_grains(model):
    by_venue_df = model.query(["Venue Name"], ["Takings"])
    assert by_venue_df.columns == ["Venue Name", "Takings"]
    assert_rows_equal(by_venue_df, [("Hall", 30), ("Barn", 50), (None, 10)])
    assert_rows_equal(model.query(["County"], ["Takings"]), [("Fen", 30), (None, 60)])
    assert_rows_equal(
        model.query([], ["Takings", "Venues", "Takings per Venue"]), [(90, 3, 30.0)]
    )


def test_filters_apply_before_aggregation_and_having_after(model):
    assert_rows_equal(
        model.query(["Kind"], ["Venues"], where={"Venue Name": ["Hall", None]}),
        [("SEAT", 2), (None, 0)],
    )
    assert_rows_equal(model.query([], ["Takings"], filters=["seated"]), [(37,)])
    assert_rows_equal(
        model.query(["Kind"], {"total": "Takings"}, having="total > 37"),
        [("STAND", 50)],
    )


def test_query_supports_expressions_order_by_and_limit(model):
    year_expr = Formula("year(`Day`)")
    assert_rows_equal(
        model.query({"year": year_expr}, ["Takings"]),
        [(2024, 37), (2023, 50), (None, 3)],
    )
    by_initial_df = model.query(
        {"initial": Formula("left(`Venue`, 1)")}, ["Takings"], where={year_expr: [2024]}
    )
    assert_rows_equal(by_initial_df, [("H", 30), (None, 7)])
    assert model.query(
        {"year": year_expr}, ["Takings"], order_by=["Takings"], limit=2
    ).collect() == [(None, 3), (2024, 37)]
    with pytest.raises(TermResolutionError, match="unknown field"):
        model.query([Formula("year(`Birthday`)")], ["Takings"])


def test_saved_model_loads_in_new_session_and_reads_appended_rows(
    spark, frames, warehouse
):
    warehouse.save("tickets", frames["tickets"], "Tickets")
    model_yaml = "columns_as_fields: true\nmeasures: [{name: seated, expr: \"count_if(kind = 'seat')\"}]"
    model_name = save_model(
        warehouse,
        "ticket_metrics",
        f"source: {warehouse.qualified('tickets')}\n{model_yaml}",
    )
    assert_rows_equal(load_model(spark, model_name).query([], ["seated"]), [(2,)])
    warehouse.insert("tickets", frames["tickets"])
    assert_rows_equal(
        load_model(spark.newSession(), model_name).query(
            ["venue_id"], ["seated"], {"venue_id": [1]}
        ),
        [(1, 2)],
    )
    for invalid_name in ("tickets", "nothing"):
        with pytest.raises(TermResolutionError, match="unknown metric model"):
            load_model(spark, warehouse.qualified(invalid_name))


def test_model_without_row_key_mitigates_join_skew(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    tables = {
        "sales": generate_sales(spark, 30_000, hot_share=0.4),
        "buyers": spark.range(1000),
    }
    model_yaml = "{source: sales, joins: [{name: buyer, source: buyers, on: source.customer_id = buyer.id}]}"
    assert (
        get_largest_partition_share(
            model_from_yaml(spark, model_yaml, tables).rows_for(["buyer.id"])
        )
        < 0.22
    )


@pytest.mark.parametrize(
    ("extra", "where"),
    [
        ("try_divide(sum(price), count(price))", {}),
        ("count(*)", {"Kind": ["SEAT"]}),
        ("count(*)", {"Kind": ["BOX"]}),
        ("count(*)", {"County": ["Fen"]}),
        ("sum(DISTINCT price) + max(price)", {}),
        ("count(venue.name)", {}),
        ("sum(price * 0.5) / 3", {}),
    ],
)
def test_pre_aggregation_preserves_results_with_null_and_duplicate_keys(
    spark, frame, frames, settings, monkeypatch, extra, where
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with_nulls_df = frame(
        "venue_id INT, kind STRING, price INT, day DATE",
        (2, "free", None, None),
        (None, "seat", 4, None),
    )
    tickets_df = frames["tickets"].union(frames["tickets"]).union(with_nulls_df)
    venues_df = frames["venues"].union(frames["venues"].where("venue_id = 1"))
    model = model_from_yaml(
        spark,
        METRIC_DEFINITION_YAML,
        frames | {"tickets": tickets_df, "venues": venues_df},
    )
    grains = {"place": ["County", "Venue Name"], "kind": ["Kind"], "total": []}
    measures = {
        "venues": "Venues",
        "per_venue": "Takings per Venue",
        "extra": Formula(extra),
    }
    actual_df = model.query_grains(grains, measures, where)
    monkeypatch.setattr(
        "tallyhouse.metrics.model.split_measures", lambda measures: None
    )
    expected_df = model.query_grains(grains, measures, where)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df)


@pytest.mark.parametrize(
    ("threshold", "join"), [("-1", "SortMergeJoin"), ("4k", "ShuffledHashJoin")]
)
def test_grains_share_one_pre_aggregated_shuffle_despite_skew(
    spark, settings, monkeypatch, threshold, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    aggregated_dfs = []
    monkeypatch.setattr(
        "tallyhouse.operators.aggregates.checkpointed",
        lambda df: aggregated_dfs.append(df) or df,
    )
    tables = {
        "sales": generate_sales(spark, 30_000, hot_share=0.4),
        "buyers": spark.range(1000),
    }
    model_yaml = "{source: sales, joins: [{name: buyer, source: buyers, on: source.customer_id = buyer.id}]}"
    grains = {
        "region": {"region": Formula("region_id")},
        "tier": {"tier": Formula("buyer.id % 3")},
    }
    measures = {
        "units": Formula("sum(quantity)"),
        "buyers": Formula("count(DISTINCT customer_id)"),
    }
    model_from_yaml(spark, model_yaml, tables).query_grains(grains, measures)
    [customer_shuffle_columns] = [
        columns
        for columns in get_shuffled_columns(*aggregated_dfs)
        if "customer_id" in columns
    ]
    assert "quantity" not in customer_shuffle_columns
    assert summarize_plan(*aggregated_dfs).joins == [join]


def test_terms_resolve_by_name_then_display_name_then_synonym(spark, frames):
    model = model_from_yaml(spark, METRIC_DEFINITION_YAML, frames)
    assert model.query(["VENUE"], ["Sales"]).columns == ["Venue Name", "Takings"]
    with pytest.raises(TermResolutionError, match="ambiguous"):
        model.query(["place"], ["Takings"])
    for fields, measures in [
        (["Weather"], ["Takings"]),
        (["Kind"], ["Losses"]),
        (["Takings"], []),
    ]:
        with pytest.raises(TermResolutionError, match="unknown"):
            model.query(fields, measures)


def test_top_n_request_falls_back_to_model_defaults(spark, frames):
    model = model_from_yaml(spark, METRIC_DEFINITION_YAML, frames)
    assert_rows_equal(
        run_top_n_request(model, TopNRequest("sales", "venue")),
        [(1, "Takings", "Venue Name", "Hall", 30.0)],
    )
    all_time_df = run_top_n_request(
        model, TopNRequest("sales", "venue", period=Between(), top=2)
    )
    assert_rows_equal(all_time_df.select("place", "label"), [(1, "Barn"), (2, "Hall")])


def test_extend_does_not_mutate_base_model(frames):
    base_model = MetricModel.from_table(frames["tickets"])
    extended_model = base_model.extend(
        [Term("Year", "year(`day`)")], [Term("Dearest", "max(price)")]
    )
    assert_rows_equal(
        extended_model.query(["Year"], ["Dearest"], where={"kind": ["seat"]}),
        [(2024, 10)],
    )
    assert not base_model.measures
    with pytest.raises(TermResolutionError, match="more than once"):
        extended_model.extend(measures=[Term("dearest", "min(price)")])


def test_circular_measures_and_unknown_sections_are_rejected(spark, frames):
    circular_model = MetricModel(
        frames["tickets"],
        measures=[Term("a", "MEASURE(b)"), Term("b", "1 + MEASURE(a)")],
    )
    with pytest.raises(TermResolutionError, match="by itself"):
        circular_model.query([], ["a"])
    with pytest.raises(ValueError, match="mesures"):
        model_from_yaml(spark, "source: tickets\nmesures: []", frames)


def test_validation_detects_duplicate_lookup_keys(spark, frames):
    tables_with_duplicates = frames | {
        "venues": frames["venues"].union(frames["venues"])
    }
    validation_df = model_from_yaml(
        spark, METRIC_DEFINITION_YAML, tables_with_duplicates
    ).validate()
    assert_rows_equal(
        validation_df, [("venue", 5, 1, 1, 2, False), ("town", 8, 2, 2, 0, True)]
    )


def test_query_prunes_unused_joins_and_columns(spark, sample_tables):
    model = sales_model(spark, sample_tables)
    assert summarize_plan(model.query(["Channel"], ["Unique Customers"])).joins == []
    plan = summarize_plan(
        model.query(
            ["Category"], ["revenue"], where={"Order Date": Between(date(2024, 7, 1))}
        )
    )
    sales_scan, products_scan = plan.scans
    assert products_scan.read_schema == "struct<product_id:bigint,category:string>"
    assert (
        sales_scan.read_schema
        == "struct<order_date:date,product_id:bigint,net_revenue:double>"
    )
    assert "GreaterThanOrEqual(order_date,2024-07-01)" in sales_scan.pushed_filters


@pytest.mark.parametrize(
    ("style", "labels"),
    [
        ({"type": "currency"}, ["$1,234.50", "-$0.75", "$0.00", "$1.01", None]),
        (
            {"type": "currency", "currency_code": "CHF", "decimal_places": 0},
            ["CHF 1,235", "-CHF 1", "CHF 0", "CHF 1", None],
        ),
        (
            {"type": "percentage", "decimal_places": {"places": 1}},
            ["123450.0%", "-75.0%", "0.0%", "100.5%", None],
        ),
        (
            {"type": "number", "decimal_places": 1},
            ["1,234.5", "-0.8", "0.0", "1.0", None],
        ),
    ],
)
def test_display_formats(frame, style, labels):
    df = frame("value DOUBLE", (1234.5,), (-0.75,), (-0.0004,), (1.005,), (None,))
    assert [
        row[0] for row in df.selectExpr(formatted("value", style)).collect()
    ] == labels


def test_percentage_format_rounds_half_away_from_zero(spark):
    style = {"type": "percentage", "decimal_places": 1}
    midpoints_df = spark.range(-9995, 10_000, 10).selectExpr(
        "id", formatted("id / 10000", style)
    )
    for basis_points, label in midpoints_df.collect():
        assert Decimal(label.removesuffix("%")) * 100 == basis_points + (
            5 if basis_points > 0 else -5
        )
