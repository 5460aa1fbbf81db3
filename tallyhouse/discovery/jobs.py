"""Profiling, search and lineage jobs for the source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.discovery import lineage, profiles
from tallyhouse.discovery.matching import match_terms
from tallyhouse.discovery.relationships import Relationship, check_relationships
from tallyhouse.functions.dates import quarter_label
from tallyhouse.marts.star import SalesStar
from tallyhouse.operators.aggregates import union_with_labels, summarize
from tallyhouse.operators.sampling import sample_rows
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse

ColumnsByTable = Mapping[str, Sequence[str]]

DOCUMENTED_TABLES = (
    "fact_sales",
    "dim_customer",
    "dim_product",
    "order_history",
    "raw_orders",
    "raw_customers",
)

FILTER_COLUMNS = {
    "order_history": ["region", "product_category", "status"],
    "dim_customer": ["segment"],
    "dim_product": ["brand", "product_name"],
}

ENTITY_COLUMNS = {
    "dim_customer": ["segment"],
    "dim_region": ["region_name"],
    "dim_product": ["category"],
}
ENTITY_ALIASES = {"b2b": "Corporate", "clothes": "Clothing"}


def profile_column_stats(
    spark: SparkSession, sf_dir: str, *, table: str = "fact_sales"
) -> DataFrame:
    """Profile every column of a table: null count, distinct count, min and max."""
    return profiles.profile_columns(read_table(spark, sf_dir, table))


def approx_column_stats(
    spark: SparkSession,
    sf_dir: str,
    *,
    tables: Sequence[str] = ("fact_sales", "order_history"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save approximate distinct counts for every column of tables too large to count exactly."""
    warehouse = warehouse or Warehouse.scratch(spark)
    statistics = {
        table: profiles.profile_columns_approx(read_table(spark, sf_dir, table))
        for table in tables
    }
    comment = "Rows, nulls and estimated distinct values of each column"
    return warehouse.save(
        "column_statistics", union_with_labels("table_name", statistics), comment
    )


def profile_data_dictionary(
    spark: SparkSession,
    sf_dir: str,
    *,
    search: str = "customer",
    tables: Sequence[str] = DOCUMENTED_TABLES,
) -> DataFrame:
    """Search table names, column names and comments, and report the completeness of each matching column."""
    return profiles.build_data_dictionary(
        {table: read_table(spark, sf_dir, table) for table in tables}, search
    )


def profile_value_dictionary(
    spark: SparkSession,
    sf_dir: str,
    *,
    columns: ColumnsByTable = FILTER_COLUMNS,
    top_n: int = 20,
) -> DataFrame:
    """List the most frequent values of string columns, so that filters can be written against actual values."""
    return profiles.build_value_dictionary(_columns(spark, sf_dir, columns), top_n)


def profile_spelling_variants(
    spark: SparkSession, sf_dir: str, *, columns: ColumnsByTable = FILTER_COLUMNS
) -> DataFrame:
    """Find values with inconsistent case or surrounding spaces, and count the rows an equality filter would miss."""
    return profiles.find_spelling_variants(_columns(spark, sf_dir, columns))


def profile_entity_match(
    spark: SparkSession,
    sf_dir: str,
    *,
    columns: ColumnsByTable = ENTITY_COLUMNS,
    aliases: Mapping[str, str] = ENTITY_ALIASES,
) -> DataFrame:
    """Match users' search terms to stored segments, regions and categories."""
    lookup_events = read_table(spark, sf_dir, "audit_log").where(
        "action_name = 'lookUpTerm'"
    )
    terms = summarize(
        lookup_events, {"term": "request_params['term']"}, use_count="count(*)"
    ).where("term IS NOT NULL")
    return match_terms(
        terms, profiles.value_counts(_columns(spark, sf_dir, columns)), aliases
    )


def profile_sample_rows(
    spark: SparkSession, sf_dir: str, *, size: int = 1000, seed: int = 1
) -> DataFrame:
    """Draw a deterministic, representative sample of the sales to preview their values and formats."""
    preview_columns = [
        "order_id",
        "order_date",
        "customer_id",
        "channel",
        "discount_pct",
        "net_revenue",
    ]
    return sample_rows(
        read_table(spark, sf_dir, "fact_sales").select(preview_columns),
        ["order_id"],
        size,
        seed,
    )


def relationship_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the declared many-to-one relationships for duplicate lookup keys and orphan rows."""
    star = SalesStar.read(spark, sf_dir)
    history, targets = read_tables(spark, sf_dir, "order_history", "sales_targets")
    target_join_keys = {
        "region": "region",
        "year(order_date)": "target_year",
        quarter_label("order_date"): "target_quarter",
    }
    return check_relationships(
        {
            "sale_customer": Relationship(
                star.sales, star.customers, {"customer_id": "customer_id"}
            ),
            "sale_product": Relationship(
                star.sales, star.products, {"product_id": "product_id"}
            ),
            "sale_region": Relationship(
                star.sales, star.regions, {"region_id": "region_id"}
            ),
            "order_target": Relationship(history, targets, target_join_keys),
        }
    )


def lineage_downstream_impact(
    spark: SparkSession, sf_dir: str, *, table: str = "prod.core.accounts"
) -> DataFrame:
    """List all downstream tables affected by a change to ``table``, with their depth and producer."""
    return lineage.find_downstream_tables(
        read_table(spark, sf_dir, "lineage_edges"), table
    )


def lineage_upstream_tables(
    spark: SparkSession, sf_dir: str, *, table: str | None = None
) -> DataFrame:
    """List all tables upstream of ``table``, which defaults to the table with the most direct sources."""
    edges = read_table(spark, sf_dir, "lineage_edges")
    return lineage.find_upstream_tables(
        edges, lineage.find_table_with_most_sources(edges) if table is None else table
    )


def lineage_table_graph(
    spark: SparkSession,
    sf_dir: str,
    *,
    table: str | None = None,
    column: str = "account_ref",
) -> DataFrame:
    """List a table's upstream column mappings and producers, flagging those that feed ``column``.

    Defaults to the table with the most direct sources. Returns no rows for an unknown table.
    """
    edges = read_table(spark, sf_dir, "lineage_edges")
    return lineage.build_table_graph(
        edges,
        lineage.find_table_with_most_sources(edges) if table is None else table,
        column,
    )


def lineage_upstream_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace the full upstream lineage of every column back to its root sources."""
    return lineage.find_upstream_columns(read_table(spark, sf_dir, "lineage_edges"))


def _columns(
    spark: SparkSession, sf_dir: str, columns: ColumnsByTable
) -> dict[str, DataFrame]:
    return {
        table: read_table(spark, sf_dir, table).select(*names)
        for table, names in columns.items()
    }
