"""Synthetic sales data for testing a cluster or query plan at any scale, without input files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import line_revenue, round_to_cents


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int = 0,
    customers: int = 1000,
    products: int = 100,
    regions: int = 10,
    hot_share: float = 0.0,
    start_date: date = date(2023, 1, 1),
    days: int = 731,
) -> DataFrame:
    """Generate ``num_rows`` synthetic ``fact_sales`` rows, with optional skew on the customer key.

    About ``hot_share`` of the rows are assigned to customer 1, in addition to its uniform share of the rest.
    Values are derived from a hash of the row ID and the seed, so task retries produce identical rows.
    """

    def build_random_int_expr(salt: str, upper_bound: int) -> str:
        return f"pmod(xxhash64(id, {seed:d}, '{salt}'), {upper_bound:d})"

    revenue_cents = round_to_cents(
        line_revenue("quantity", "unit_price", "discount_pct", "fraction")
    )
    sales_df = spark.range(num_rows).selectExpr(
        "id AS order_id",
        f"date_add(DATE '{start_date.isoformat()}', int({build_random_int_expr('day', days)})) AS order_date",
        f"1 + {build_random_int_expr('product', products)} AS product_id",
        f"IF({build_random_int_expr('hot', 1000)} < {1000 * hot_share}, 1, 1 + {build_random_int_expr('customer', customers)}) AS customer_id",
        f"1 + {build_random_int_expr('region', regions)} AS region_id",
        f"array('online', 'kiosk', 'phone')[int({build_random_int_expr('channel', 3)})] AS channel",
        f"1 + {build_random_int_expr('quantity', 6)} AS quantity",
        f"(400 + {build_random_int_expr('price', 30_000)}) / 100 AS unit_price",
        f"{build_random_int_expr('discount', 4)} * 5 / 100 AS discount_pct",
    )
    return sales_df.selectExpr(
        "*",
        f"{revenue_cents} / 100 AS net_revenue",
        "rint(quantity * unit_price * 55) / 100 AS cost",
    )
