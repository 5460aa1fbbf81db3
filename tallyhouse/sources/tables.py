"""Schemas and readers for the retailer's source tables, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder

SCHEMAS = {
    # Sales star schema
    "fact_sales": """order_id BIGINT, order_date DATE, product_id BIGINT, customer_id BIGINT, region_id BIGINT,
        channel STRING, quantity BIGINT, unit_price DOUBLE, discount_pct DOUBLE, net_revenue DOUBLE,
        cost DOUBLE""",
    "dim_customer": """customer_id BIGINT, customer_name STRING, segment STRING, region_id BIGINT,
        join_date STRING, address STRUCT<street: STRING, city: STRING, state: STRING, zipcode: STRING>,
        preferences STRUCT<favorite_category: STRING, notifications_enabled: BOOLEAN, loyalty_tier: STRING>,
        tags ARRAY<STRING>""",
    "dim_product": "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, brand STRING",
    "dim_region": "region_id BIGINT, region_name STRING, territory STRING, readers ARRAY<STRING>",
    "sales_targets": """region STRING, target_year INT, target_quarter STRING, target_revenue DOUBLE,
        target_orders INT""",
    # Feeds with at-least-once delivery
    "raw_orders": """o_orderkey BIGINT, o_custkey BIGINT COMMENT 'Key of the ordering Customer',
        o_orderstatus STRING, o_totalprice DOUBLE COMMENT 'Order amount', o_orderdate DATE,
        o_orderpriority STRING, o_clerk STRING, o_shippriority INT, _ingested_at TIMESTAMP_NTZ""",
    "raw_customers": """c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey INT, c_phone STRING,
        c_acctbal DOUBLE, c_mktsegment STRING, c_comment STRING, _ingested_at TIMESTAMP_NTZ""",
    "order_history": """order_id BIGINT, order_date DATE, customer_id BIGINT, region STRING, product_id BIGINT,
        product_category STRING, channel STRING, status STRING, quantity BIGINT, unit_price DOUBLE,
        discount_pct BIGINT, customer_email STRING, load_batch INT""",
    "raw_events": "event_id BIGINT, event_type STRING, event_timestamp TIMESTAMP_NTZ, payload STRING",
    "sensor_readings": """reading_id BIGINT, sensor_id STRING, reading_timestamp TIMESTAMP_NTZ,
        temperature DOUBLE, humidity DOUBLE""",
    # Workspace logs
    "audit_log": """event_id BIGINT, event_time TIMESTAMP_NTZ, event_date DATE,
        user_identity STRUCT<email: STRING>, action_name STRING, request_params MAP<STRING, STRING>,
        source_ip_address STRING, service_name STRING""",
    "lineage_edges": """source_table STRING, source_column STRING, target_table STRING, target_column STRING,
        producer STRING, event_time TIMESTAMP_NTZ""",
    # Wholesale system
    "orders": """o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE,
        l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING,
        l_shipdate TIMESTAMP_NTZ""",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
}


def table_path(source_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def require_table(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return a source table's absolute path. Raise if it is missing, since some readers would treat it as empty."""
    table_folder = Folder(spark, table_path(source_dir, name))
    if not table_folder.holds("."):
        raise FileNotFoundError(table_folder.path)
    return table_folder.path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the given order."""
    return [read_table(spark, source_dir, name) for name in names]


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a source table as a file stream, optionally limiting the size of each micro-batch."""
    require_table(spark, source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # The file stream source rejects a plain file path, but accepts a glob matching a single file or folder.
    return reader.parquet(table_path(source_dir, "{" + name + "}"))
