"""A gold table of daily shop revenue, partitioned by month. Each load overwrites only the partitions it affects."""

from pyspark.sql import DataFrame

from tallyhouse.analysis.shop_orders import AMOUNT_CENTS
from tallyhouse.functions.dates import in_month, month_start
from tallyhouse.functions.money import total
from tallyhouse.operators.aggregates import summarize
from tallyhouse.sources.stored import StoredTable

ORDER_MONTH = month_start("order_date")


def daily_revenue(history: DataFrame, write_no: int) -> DataFrame:
    """Aggregate order count and revenue by day and region, tagged with ``write_no``. Null dates are excluded."""
    return summarize(
        history.where("order_date IS NOT NULL"),
        {"order_month": ORDER_MONTH, "order_date": "order_date", "region": "region"},
        order_count="count(*)",
        total_revenue=total(AMOUNT_CENTS),
    ).selectExpr("*", f"{write_no:d} AS write_no")


def restate_months(
    gold_table: StoredTable, history: DataFrame, load_df: DataFrame, write_no: int
) -> None:
    """Recompute each month present in ``load_df`` from the full ``history``, however late its rows arrived."""
    months = sorted(
        row.month
        for row in summarize(load_df, {"month": ORDER_MONTH}).dropna().collect()
    )
    if months:
        # Date range predicates allow file skipping, which a filter on the derived month would not.
        predicate = " OR ".join(in_month("order_date", month) for month in months)
        gold_table.replace_partitions(daily_revenue(history.where(predicate), write_no))
