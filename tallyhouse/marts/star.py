"""The sales star schema, its date dimension and its denormalized wide table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import to_cents, from_units
from tallyhouse.operators.aggregates import named
from tallyhouse.operators.joins import Lookup, star_join
from tallyhouse.sources.tables import read_tables

STAR_TABLES = ("fact_sales", "dim_product", "dim_customer", "dim_region")

# Sale amounts in cents. Profit is null if either revenue or cost is null.
REVENUE = to_cents("net_revenue")
COST = to_cents("cost")
PROFIT = f"({REVENUE} - {COST})"

WIDE_COLUMNS = (
    "order_id",
    "order_date",
    "order_year",
    "order_quarter",
    "order_month_name",
    "region",
    "territory",
    "product_name",
    "product_category",
    "product_subcategory",
    "customer_name",
    "customer_segment",
    "channel",
    "quantity",
    "unit_price",
    "discount_pct",
    "net_revenue",
    "cost",
    "profit",
)

# Dimension attributes by join key, as {output alias: dimension column}.
ATTRIBUTES = {
    "region_id": {"region": "region_name", "territory": "territory"},
    "product_id": {
        "product_name": "product_name",
        "product_category": "category",
        "product_subcategory": "subcategory",
    },
    "customer_id": {"customer_name": "customer_name", "customer_segment": "segment"},
}


@dataclass(frozen=True, eq=False)
class SalesStar:
    """The sales fact table and its three dimension tables."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "SalesStar":
        """Read the fact and dimension tables from a source directory."""
        return cls(*read_tables(spark, source_dir, *STAR_TABLES))

    def where(self, condition: str) -> "SalesStar":
        """Return a copy with the fact table filtered by ``condition``."""
        return replace(self, sales=self.sales.where(condition))

    def flat(self, attributes: Sequence[str] | None = None) -> DataFrame:
        """Enrich sales with the requested ``ATTRIBUTES``, or all of them by default.

        Only the required dimensions are joined. Sales with no match in one of those dimensions are dropped.
        """
        all_attributes = [alias for columns in ATTRIBUTES.values() for alias in columns]
        attributes = all_attributes if attributes is None else attributes
        if unknown := sorted(set(attributes) - set(all_attributes)):
            raise ValueError(f"no dimension has the attributes {unknown}")
        dimensions = {
            "region_id": self.regions,
            "product_id": self.products,
            "customer_id": self.customers,
        }
        lookups = []
        for join_key, columns in ATTRIBUTES.items():
            if selected_columns := {
                alias: column
                for alias, column in columns.items()
                if alias in attributes
            }:
                lookups.append(
                    Lookup(
                        dimensions[join_key].selectExpr(
                            join_key, *named(selected_columns)
                        ),
                        join_key,
                    )
                )
        return star_join(self.sales, lookups, spread_by=["order_id"])

    def wide(self, date_dim: DataFrame) -> DataFrame:
        """Join sales to all dimensions, including ``date_dim``, and add profit. Unmatched sales are dropped."""
        dates = date_dim.selectExpr(
            "date_key AS order_date",
            "year AS order_year",
            "quarter AS order_quarter",
            "month_name AS order_month_name",
        )
        joined = star_join(
            self.flat(), [Lookup(dates, "order_date")], spread_by=["order_id"]
        )
        return joined.selectExpr(
            "*", f"CAST({from_units(PROFIT)} AS DECIMAL(18, 2)) AS profit"
        ).select(*WIDE_COLUMNS)


def build_date_dimension(facts: DataFrame, date_column: str) -> DataFrame:
    """Generate one row per day for the full calendar years spanned by ``facts``, including days with no facts."""
    years = facts.selectExpr(
        f"explode(sequence(year(min({date_column})), year(max({date_column})))) AS year"
    )
    dates = years.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_key"
    )
    return dates.selectExpr(
        "date_key",
        "year(date_key) AS year",
        "month(date_key) AS month",
        "day(date_key) AS day",
        "quarter(date_key) AS quarter",
        "date_format(date_key, 'MMMM') AS month_name",
        "date_format(date_key, 'EEEE') AS day_name",
        "weekofyear(date_key) AS week_of_year",
    )
