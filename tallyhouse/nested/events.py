"""Parse the JSON payloads of web events into typed columns."""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.json_fields import parse_json_object, cast_json_value
from tallyhouse.functions.text import literal, quoted
from tallyhouse.operators.aggregates import named

PAYLOAD_SCHEMAS = {
    "purchase": {
        "product_id": "bigint",
        "product_name": "string",
        "amount": "double",
        "currency": "string",
        "quantity": "int",
    },
    "page_view": {"page": "string", "referrer": "string", "duration_seconds": "int"},
    "signup": {"plan": "string", "trial_days": "int", "source": "string"},
}


class PayloadField(NamedTuple):
    """A JSON path into a payload, such as ``context.flags[0]``, and the type to cast its value to."""

    path: str
    data_type: str = "string"


def build_typed_field_exprs(parsed_column: str, schema: Mapping[str, str]) -> list[str]:
    """Build a typed select expression for each key of ``schema``, from a column produced by ``parse_json_object``."""
    return named(
        {
            key: cast_json_value(f"{parsed_column}.{quoted(key)}", dtype)
            for key, dtype in schema.items()
        }
    )


def with_declared_fields(events_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select ``event_id`` and the declared top-level payload fields. All events are kept; invalid values are null."""
    parsed_df = events_df.selectExpr(
        "event_id", f"{parse_json_object('payload', schema)} AS parsed"
    )
    return parsed_df.selectExpr("event_id", *build_typed_field_exprs("parsed", schema))


def with_extracted_fields(events_df: DataFrame, **fields: PayloadField) -> DataFrame:
    """Select ``event_id`` and values extracted by path from payloads of any shape. Quoted integers parse as numbers."""
    keys, field_exprs = [], {}
    for name, field in fields.items():
        key, inner_path = re.fullmatch(r"([^.\[]*)(.*)", field.path).groups()
        value_expr = f"parsed.{quoted(key)}"
        if inner_path:
            value_expr = f"try_variant_get({value_expr}, {literal('$' + inner_path)})"
        keys.append(key)
        field_exprs[name] = cast_json_value(
            value_expr, field.data_type, quoted_integers=True
        )
    parsed_df = events_df.selectExpr(
        "event_id", f"{parse_json_object('payload', keys)} AS parsed"
    )
    return parsed_df.selectExpr("event_id", *named(field_exprs))


def parse_purchases(events_df: DataFrame) -> DataFrame:
    """Parse purchase events with their declared schema and compute each line total in its original currency."""
    purchases_df = with_declared_fields(
        events_df.where("event_type = 'purchase'"), PAYLOAD_SCHEMAS["purchase"]
    )
    return purchases_df.withColumn("total_line_value", col("amount") * col("quantity"))


def parse_page_views(events_df: DataFrame) -> DataFrame:
    """Extract page, referrer and duration from page views. Some browsers send the duration as a string."""
    return with_extracted_fields(
        events_df.where("event_type = 'page_view'"),
        page=PayloadField("page"),
        referrer=PayloadField("referrer"),
        duration_seconds=PayloadField("duration_seconds", "int"),
    )
