"""Jobs that flatten, select and export nested data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.nested import events, profiles
from tallyhouse.sources.stored import create_empty_df
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

AUDIENCES = {
    "gold_states": "preferences.loyalty_tier = 'Gold' AND address.state IN ('OR', 'TX')",
    "vip": "array_contains(tags, 'vip')",
}


def events_purchase_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse purchase event payloads into typed columns and compute line totals."""
    return events.parse_purchases(read_table(spark, sf_dir, "raw_events"))


def events_page_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract page, referrer and duration from page view payloads."""
    return events.parse_page_views(read_table(spark, sf_dir, "raw_events"))


def profiles_typed_load(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the profiles into a table with an explicit nested schema and return them flattened."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.save(
        "customer_profiles",
        create_empty_df(spark, profiles.PROFILE_SCHEMA),
        "Profiles of retail customers",
    )
    warehouse.insert("customer_profiles", _read_profiles(spark, sf_dir))
    return profiles.flatten_profiles(warehouse.read("customer_profiles"))


def profiles_nested_build(
    spark: SparkSession, sf_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build nested shopper profiles from flat order rows, save them, and return them flattened."""
    warehouse = warehouse or Warehouse.scratch(spark)
    shoppers_df = profiles.build_shopper_profiles(
        read_table(spark, sf_dir, "order_history")
    )
    typed_df = shoppers_df.to(StructType.fromDDL(profiles.SHOPPER_SCHEMA))
    return profiles.explode_categories(
        warehouse.save(
            "shopper_profiles", typed_df, "What each shop customer buys, and when"
        )
    )


def profiles_audiences(
    spark: SparkSession, sf_dir: str, *, audiences: Mapping[str, str] = AUDIENCES
) -> DataFrame:
    """Select customer audiences by nested profile fields and by tag."""
    return profiles.match_audiences(_read_profiles(spark, sf_dir), audiences)


def profiles_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize the nested profile columns to JSON strings for downstream systems."""
    return profiles.serialize_nested_columns(_read_profiles(spark, sf_dir))


def profiles_tag_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the frequency of each customer tag."""
    return profiles.tag_frequency(_read_profiles(spark, sf_dir))


def customers_parse_join_dates(
    spark: SparkSession,
    sf_dir: str,
    *,
    year_end: date = date(2024, 12, 31),
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse customers' manually entered join dates and save the result."""
    join_dates_df = profiles.parse_join_dates(
        read_table(spark, sf_dir, "dim_customer"), year_end
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.save(
        "customer_join_dates", join_dates_df, "When each retail customer joined"
    )


def _read_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.build_customer_profiles(read_table(spark, sf_dir, "dim_customer"))
