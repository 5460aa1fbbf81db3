"""Test JSON path extraction from payloads, and serialization and loading of nested customer profiles."""

import json

from tallyhouse.nested import events, jobs, profiles
from tallyhouse.nested.events import PayloadField
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_rows_equal


def test_extracts_payload_fields_at_any_depth(frame):
    # Synthetic payloads; the last one is intentionally truncated.
    payloads = [
        '{"context": {"flags": ["a", "b"], "depth": "-07"}, "on": true}',
        '{"context": {"flags": [1], "depth": 1.5}, "on": "1"}',
        '{"context": "flat"}',
        '{"context": {"depth": 3}',
    ]
    extracted_df = events.with_extracted_fields(
        frame("event_id BIGINT, payload STRING", *enumerate(payloads)),
        flag=PayloadField("context.flags[1]"),
        depth=PayloadField("context.depth", "int"),
        on=PayloadField("on", "boolean"),
    )
    assert_rows_equal(
        extracted_df,
        [(0, "b", -7, True), *[(event_id, None, None, None) for event_id in (1, 2, 3)]],
    )


def test_nested_columns_round_trip_through_json(frame):
    def drop_null_fields(struct):
        return struct and {
            name: value for name, value in struct.asDict().items() if value is not None
        }

    source_df = profiles.build_customer_profiles(
        frame(
            SCHEMAS["dim_customer"], *generate_edge_case_tables(seed=6)["dim_customer"]
        )
    )
    for profile, serialized_row in zip(
        source_df.collect(),
        profiles.serialize_nested_columns(source_df).collect(),
        strict=True,
    ):
        parsed = [text and json.loads(text) for text in serialized_row[2:]]
        assert parsed == [
            drop_null_fields(profile.address),
            drop_null_fields(profile.preferences),
            profile.tags,
        ]


def test_reload_overwrites_nested_table(spark, sample_tables, warehouse):
    for _ in range(2):
        jobs.profiles_typed_load(spark, sample_tables, warehouse=warehouse)
    source_df = profiles.build_customer_profiles(
        read_table(spark, sample_tables, "dim_customer")
    )
    assert_rows_equal(
        profiles.serialize_nested_columns(warehouse.read("customer_profiles")),
        profiles.serialize_nested_columns(source_df),
    )
