"""Test dashboard definitions, filter and selection scoping, snapshots and permissions."""

import json
from dataclasses import replace

import pytest

from tallyhouse.dashboards import jobs, permissions, snapshots
from tallyhouse.dashboards.canvas import import_canvas
from tallyhouse.dashboards.definition import (
    Dashboard,
    Dataset,
    DefinitionError,
    Dropdown,
    Filter,
    Page,
    Widget,
)
from tallyhouse.dashboards.state import Mark, ViewerState
from tallyhouse.dashboards.widgets import evaluate_dashboard, build_marks_table
from tallyhouse.functions.selections import Between
from tallyhouse.sources.versions import VersionedFolder
from tests.support import assert_rows_equal, resolve_local_path

REVENUE_MEASURES = {"takings": "sum(price)"}

TICKETS_DASHBOARD = Dashboard(
    datasets={
        "tickets": Dataset(
            "SELECT * FROM {tickets} WHERE :kind IN ('All', kind)",
            parameters={"kind": "All"},
        )
    },
    pages=[
        Page(
            "summary",
            [
                Widget("note", "text"),
                Widget("total", "counter", "tickets", measures={"sold": "count(*)"}),
                Widget("shares", "pie", "tickets", {"town": "town"}, REVENUE_MEASURES),
                Widget(
                    "cells",
                    "bar",
                    "tickets",
                    {"town": "town", "kind": "kind"},
                    {"most": "max(${measured})"},
                ),
            ],
        ),
        Page(
            "details",
            [
                Widget(
                    "list",
                    "table",
                    "tickets",
                    {"price": "price"},
                    aggregated=False,
                    sort={"price": "descending"},
                )
            ],
            filters=[Filter("town", {"tickets": "town"})],
        ),
    ],
    filters=[Filter("price", {"tickets": "price"})],
    variables={"measured": ["price", "seats"]},
)


@pytest.fixture
def sources(frame):
    rows = [
        ("Ely", "seat", 10, 1),
        ("Ely", "stand", 20, 0),
        ("Rye", "seat", 30, 4),
        (None, "seat", 40, 2),
    ]
    return {"tickets": frame("town STRING, kind STRING, price INT, seats INT", *rows)}


@pytest.fixture
def shown(spark, sources):
    def evaluate_widgets(state, dashboard=TICKETS_DASHBOARD):
        return {
            data.widget: data.in_order()
            for data in evaluate_dashboard(spark, dashboard, sources, {"viewer": state})
        }

    return evaluate_widgets


def test_empty_selection_leaves_widgets_unfiltered(shown):
    widgets = shown(ViewerState(selections={"town": []}))
    assert set(widgets) == {"total", "shares", "cells", "list"}
    assert_rows_equal(widgets["total"], [(4,)])
    assert_rows_equal(
        widgets["shares"], [("Ely", 30, 0.3), ("Rye", 30, 0.3), (None, 40, 0.4)]
    )
    assert [row.price for row in widgets["list"].collect()] == [40, 30, 20, 10]


def test_global_filter_applies_to_all_pages_and_page_filter_to_one(shown):
    widgets = shown(ViewerState(selections={"price": Between(20), "town": ["Ely"]}))
    assert_rows_equal(widgets["total"], [(3,)])
    assert_rows_equal(widgets["list"], [(20,)])


def test_parameters_bind_as_literals_and_counter_handles_empty_dataset(shown):
    assert_rows_equal(shown(ViewerState(parameters={"kind": "stand"}))["total"], [(1,)])
    widgets = shown(ViewerState(parameters={"kind": "x') OR true --"}))
    assert_rows_equal(widgets["total"], [(0,)])
    assert_rows_equal(widgets["shares"], [])


def test_widget_results_are_independent_of_other_widgets_on_page(shown):
    per_seat_measures = {"per_seat": "avg(price / seats)"}
    seated_filter = {"seats": Between(1)}
    widgets = [
        Widget(
            "per_seat",
            "counter",
            "tickets",
            measures=per_seat_measures,
            filters=seated_filter,
        ),
        Widget(
            "by_town",
            "bar",
            "tickets",
            {"town": "town"},
            per_seat_measures,
            filters=seated_filter,
        ),
        Widget(
            "in_rye",
            "counter",
            "tickets",
            measures=per_seat_measures,
            filters={"town": ["Rye"]},
        ),
        *TICKETS_DASHBOARD.pages[0].widgets[1:],
    ]
    combined_results = shown(
        ViewerState(), replace(TICKETS_DASHBOARD, pages=[Page("all", widgets)])
    )
    assert_rows_equal(combined_results["per_seat"], [(12.5,)])
    for widget in widgets:
        isolated_results = shown(
            ViewerState(), replace(TICKETS_DASHBOARD, pages=[Page("one", [widget])])
        )
        assert_rows_equal(combined_results[widget.name], isolated_results[widget.name])


@pytest.mark.parametrize("choices", [["seat", "stand"], "kinds"])
def test_dropdown_sets_parameter_and_rejects_invalid_choices(shown, choices):
    datasets = {
        **TICKETS_DASHBOARD.datasets,
        "kinds": Dataset("SELECT kind FROM {tickets}"),
    }
    dashboard = replace(
        TICKETS_DASHBOARD,
        datasets=datasets,
        dropdowns=[Dropdown("pick", {"tickets": "kind"}, choices, "seat")],
    )
    assert_rows_equal(shown(ViewerState(), dashboard)["total"], [(3,)])
    assert_rows_equal(
        shown(ViewerState(dropdowns={"pick": "stand"}), dashboard)["total"], [(1,)]
    )
    for state in (
        ViewerState(dropdowns={"pick": "All"}),
        ViewerState(parameters={"kind": "All"}),
    ):
        with pytest.raises(DefinitionError, match="does not offer"):
            shown(state, dashboard)


def test_variable_switches_measure_column_and_preserves_grouping(shown):
    cells_df = shown(ViewerState(variables={"measured": "seats"}))["cells"]
    assert_rows_equal(
        cells_df,
        [
            ("Ely", "seat", 1),
            ("Ely", "stand", 0),
            ("Rye", "seat", 4),
            (None, "seat", 2),
        ],
    )


def test_click_cross_filters_only_other_widgets_on_same_page(shown):
    widgets = shown(ViewerState(click=Mark("summary", "shares", {"town": None})))
    assert_rows_equal(widgets["cells"], [(None, "seat", 40)])
    assert (widgets["shares"].count(), widgets["list"].count()) == (3, 4)


def test_drill_through_sets_existing_filters_and_applies_remaining_dimensions(shown):
    state = ViewerState().drilled(
        TICKETS_DASHBOARD,
        Mark("summary", "cells", {"town": "Ely", "kind": "seat"}),
        "details",
    )
    assert state.selections == {"town": ["Ely"]}
    widgets = shown(state)
    assert_rows_equal(widgets["list"], [(10,)])
    assert_rows_equal(widgets["total"], [(4,)])


@pytest.mark.parametrize(
    "state",
    [
        ViewerState(selections={"county": ["Fen"]}),
        ViewerState(parameters={"year": 2024}),
        ViewerState(variables={"measured": "town"}),
        ViewerState(click=Mark("summary", "shares", {"kind": "seat"})),
        ViewerState(click=Mark("summary", "nothing", {})),
    ],
)
def test_invalid_viewer_state_is_rejected(shown, state):
    with pytest.raises(DefinitionError):
        shown(state)


@pytest.mark.parametrize(
    ("widgets", "complaint"),
    [
        (
            [{"name": "chart", "type": "bar", "dataset": "nowhere"}],
            "undefined dataset 'nowhere'",
        ),
        ([{"name": "note", "type": "text"}] * 2, "more than one widget"),
        ([{"name": "note", "type": "text", "colour": "red"}], "colour"),
    ],
)
def test_invalid_definitions_are_rejected(widgets, complaint):
    with pytest.raises(DefinitionError, match=complaint):
        Dashboard.from_json(
            json.dumps(
                {"datasets": {}, "pages": [{"name": "only", "widgets": widgets}]}
            )
        )


def test_imports_canvas_export_backed_by_catalog_tables(spark, sources, warehouse):
    warehouse.save("tickets", sources["tickets"], "Tickets")

    def make_layout_item(name, widget_type, expressions, disaggregated, encodings=()):
        fields = [
            {"name": expression.lower().replace("`", ""), "expression": expression}
            for expression in expressions
        ]
        query = {
            "datasetName": "sold",
            "fields": fields,
            "disaggregated": disaggregated,
        }
        spec = {"widgetType": widget_type, "encodings": dict(encodings)}
        return {"widget": {"name": name, "queries": [{"query": query}], "spec": spec}}

    seats_axis = {"fieldName": "seats", "scale": {"type": "quantitative"}}
    layout = [
        {"widget": {"name": "heading"}},
        make_layout_item("towns", "filter-multi-select", ["`town`"], True),
        make_layout_item("kinds", "bar", ["`kind`", "SUM(`price`)"], False),
        make_layout_item("each", "bar", ["`seats`", "`kind`"], True, {"y": seats_axis}),
        make_layout_item(
            "prices", "counter", ["`price`"], True, {"value": {"fieldName": "price"}}
        ),
        make_layout_item("dear", "bar", ["count_if(price > 35)", "upper(kind)"], False),
    ]
    datasets = [
        {"name": "sold", "query": f"SELECT * FROM {warehouse.qualified('tickets')}"}
    ]
    dashboard = import_canvas(
        spark,
        json.dumps(
            {"datasets": datasets, "pages": [{"name": "only", "layout": layout}]}
        ),
    )
    marks_df = build_marks_table(
        evaluate_dashboard(
            spark,
            dashboard,
            {},
            {"viewer": ViewerState(selections={"towns": ["Rye", None]})},
        )
    )
    options = [("towns", town, None) for town in ("Ely", "Rye", None)]
    expected = [
        *options,
        ("kinds", "seat", 70.0),
        ("each", "seat", 4.0),
        ("each", "seat", 2.0),
    ]
    expected += [("prices", None, 30.0), ("prices", None, 40.0), ("dear", "SEAT", 1.0)]
    assert_rows_equal(marks_df.select("widget", "label", "value"), expected)


def test_snapshot_matches_live_dashboard_after_failed_refresh(
    spark, sources, shown, warehouse
):
    dashboard = replace(TICKETS_DASHBOARD, pages=TICKETS_DASHBOARD.pages[1:])
    audiences = {
        "all staff": ViewerState(),
        "Ely/Fen [1]": ViewerState(selections={"town": ["Ely"]}),
    }

    def open_snapshot_folder():
        return VersionedFolder(spark, warehouse.path("digest"))

    snapshots.refresh_snapshot(open_snapshot_folder(), dashboard, sources, audiences)
    failing_sources = {
        "tickets": sources["tickets"].where("raise_error('stopped') IS NULL")
    }
    with pytest.raises(Exception, match="stopped"):
        snapshots.refresh_snapshot(
            open_snapshot_folder(), dashboard, failing_sources, audiences
        )
    for audience, state in audiences.items():
        [stored_widget] = snapshots.read_snapshot(open_snapshot_folder(), audience)
        assert_rows_equal(stored_widget.rows, shown(state, dashboard)["list"])
    attachment_dir = resolve_local_path(
        snapshots.get_attachment_paths(open_snapshot_folder(), "Ely/Fen [1]")[
            "details", "list"
        ]
    )
    assert {
        line
        for file in attachment_dir.glob("part-*")
        for line in file.read_text().split()
    } == {"price", "10", "20"}

    snapshots.refresh_snapshot(
        open_snapshot_folder(), dashboard, sources, {"all staff": ViewerState()}
    )
    with pytest.raises(LookupError):
        snapshots.read_snapshot(open_snapshot_folder(), "Ely/Fen [1]")


def test_empty_region_selection_includes_all_regions(spark, sample_tables):
    marks = jobs.dashboard_sales_overview(spark, sample_tables, regions=[]).collect()
    region_options = {row.label for row in marks if row.widget == "region_options"}
    assert {
        row.label for row in marks if row.widget == "region_revenue"
    } == region_options


def test_row_level_security_uses_viewer_or_publisher_grants_by_mode(frame, sources):
    readers = {"Ely": ["pat", "kim", "kim"], "Rye": ["pat", None], "Hay": None}
    towns_df = frame("town STRING, readers ARRAY<STRING>", *readers.items())
    grants_df = permissions.explode_grants(towns_df, "town", "readers")

    def get_visible_prices(viewer, mode):
        visible_df = permissions.filter_visible_rows(
            sources["tickets"], grants_df, "town", viewer, "pat", mode
        )
        return sorted(row.price for row in visible_df.collect())

    assert get_visible_prices("kim", "individual") == [10, 20]
    assert get_visible_prices("kim", "shared") == [10, 20, 30]
    assert get_visible_prices("stranger", "individual") == []
