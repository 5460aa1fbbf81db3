"""Customer profiles with nested address, preferences and tags columns."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.text import literal
from tallyhouse.operators.aggregates import summarize

PROFILE_SCHEMA = """
    customer_id BIGINT,
    name STRING,
    address STRUCT<street: STRING, city: STRING, state: STRING, zipcode: STRING>,
    preferences STRUCT<favorite_category: STRING, notifications_enabled: BOOLEAN, loyalty_tier: STRING>,
    tags ARRAY<STRING>
"""

SHOPPER_SCHEMA = """
    customer_id BIGINT,
    preferences STRUCT<favorite_category: STRING, favorite_channel: STRING>,
    activity STRUCT<order_count: BIGINT, first_order_date: DATE, last_order_date: DATE>,
    categories ARRAY<STRING>
"""

NESTED_COLUMNS = ("address", "preferences", "tags")
AUDIENCE_COLUMNS = ("customer_id", "name", "address.city", "preferences.loyalty_tier")


def build_customer_profiles(customers_df: DataFrame) -> DataFrame:
    """Select the ``PROFILE_SCHEMA`` columns in schema order."""
    return customers_df.selectExpr(
        "customer_id", "customer_name AS name", *NESTED_COLUMNS
    )


def build_shopper_profiles(order_history_df: DataFrame) -> DataFrame:
    """Build a ``SHOPPER_SCHEMA`` row for each customer with shop orders. Tied favorites resolve to the smallest value.

    Rows are pre-aggregated by customer and value, which keeps the collected data small for high-volume customers.
    """
    orders_df = order_history_df.where("customer_id IS NOT NULL")
    unpivoted_df = orders_df.unpivot(
        "customer_id", ["product_category", "channel"], "kind", "value"
    ).dropna()
    counts_df = summarize(
        unpivoted_df, ["customer_id", "kind", "value"], uses="count(*)"
    )
    preferences_df = summarize(
        counts_df,
        ["customer_id"],
        favorite_category="min(IF(kind = 'product_category', struct(-uses, value), NULL)).value",
        favorite_channel="min(IF(kind = 'channel', struct(-uses, value), NULL)).value",
        categories="sort_array(collect_list(IF(kind = 'product_category', value, NULL)))",
    )
    activity_df = summarize(
        orders_df,
        ["customer_id"],
        order_count="count(DISTINCT order_id)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    return activity_df.join(preferences_df, "customer_id", "left").selectExpr(
        "customer_id",
        "struct(favorite_category, favorite_channel) AS preferences",
        "struct(order_count, first_order_date, last_order_date) AS activity",
        "coalesce(categories, array()) AS categories",
    )


def explode_categories(shoppers_df: DataFrame) -> DataFrame:
    """Flatten ``SHOPPER_SCHEMA`` rows to one row per category, with a 1-based ``position``.

    Shoppers with no categories get a single row with a null category.
    """
    exploded_df = shoppers_df.selectExpr(
        "customer_id", "preferences.*", "activity.*", "posexplode_outer(categories)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (pos, col)", "pos + 1 AS position", "col AS category"
    )


def flatten_profiles(profiles_df: DataFrame) -> DataFrame:
    """Flatten struct fields into top-level columns and replace the tags array with its size."""
    return profiles_df.selectExpr(
        "customer_id",
        "name",
        "address.*",
        "preferences.*",
        "array_size(tags) AS tag_count",
    )


def match_audiences(profiles_df: DataFrame, audiences: Mapping[str, str]) -> DataFrame:
    """Return one row per audience and matching profile, using a single scan."""
    membership_sql = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in audiences.items()
    )
    matched_df = profiles_df.where(
        " OR ".join(f"({condition})" for condition in audiences.values())
    )
    # Select the nested fields before the explode so the scan can prune the unused ones.
    projected_df = matched_df.selectExpr(
        *AUDIENCE_COLUMNS, f"array({membership_sql}) AS audiences"
    )
    return projected_df.selectExpr(
        "explode(audiences) AS audience", "* EXCEPT (audiences)"
    ).where("audience IS NOT NULL")


def serialize_nested_columns(profiles_df: DataFrame) -> DataFrame:
    """Serialize the nested columns to compact JSON. Null fields are omitted; null array elements are kept."""
    json_columns = [
        to_json(name, {"ignoreNullFields": "true"}).alias(f"{name}_json")
        for name in NESTED_COLUMNS
    ]
    return profiles_df.select("customer_id", "name", *json_columns)


def tag_frequency(profiles_df: DataFrame) -> DataFrame:
    """Count occurrences and distinct customers for each tag.

    Each customer has one row, so tags are deduplicated within that row. Only per-tag counts are shuffled,
    whereas COUNT(DISTINCT customer_id) would shuffle every (tag, customer) pair.
    """
    tags_df = profiles_df.selectExpr(
        "array_size(tags) AS uses",
        "posexplode(tags || array_distinct(tags)) AS (place, tag)",
    )
    return summarize(
        tags_df,
        ["tag"],
        use_count="count_if(place < uses)",
        customer_count="count_if(place >= uses)",
    )


def parse_join_dates(customers_df: DataFrame, year_end: date) -> DataFrame:
    """Parse the ``join_date`` string and add calendar attributes. Customers with an invalid date are kept."""
    parsed_df = customers_df.selectExpr(
        "customer_id", f"{parse_date('join_date')} AS joined_on"
    )
    return parsed_df.selectExpr(
        "*",
        "year(joined_on) AS join_year",
        "coalesce(date_format(joined_on, 'yyyy-MM'), 'unknown') AS join_month",
        f"datediff(DATE '{year_end.isoformat()}', joined_on) AS days_to_year_end",
        "date_add(joined_on, 30) AS thirty_days_later",
    )
