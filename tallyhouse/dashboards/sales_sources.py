"""Data sources for the sales dashboards' datasets. Amounts are also exposed as integer cents for exact sums."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.marts.star import COST, PROFIT, REVENUE, SalesStar
from tallyhouse.metrics.loading import sales_model
from tallyhouse.metrics.model import MetricModel
from tallyhouse.operators.aggregates import named, summarize
from tallyhouse.plans.checkpoints import checkpointed

CENTS_EXPRESSIONS = {
    "revenue_cents": REVENUE,
    "cost_cents": COST,
    "profit_cents": PROFIT,
}
COUNT_MEASURES = {"orders": "count(*)", "priced_orders": "count(net_revenue)"}
TOTAL_MEASURES = COUNT_MEASURES | {
    name: f"sum({expr})" for name, expr in CENTS_EXPRESSIONS.items()
}


class SalesSources(Mapping):
    """A mapping of names to data sources, each built lazily on first access.

    ``only`` is a predicate that pre-filters the sales and must be implied by every displayed widget's filters.
    Joins with large dimensions then detect skewed keys on the filtered sales only.
    """

    NAMES = ("gold_sales", "monthly_sales", "region_sales", "products", "sales_model")

    def __init__(self, spark: SparkSession, folder: str, only: str = "true"):
        self._spark = spark
        self._folder = folder
        self._only = only

    @cached_property
    def gold_sales(self) -> DataFrame:
        """Denormalized sales with a non-null order date and a matching region, product and customer."""
        return (
            self._star.where("order_date IS NOT NULL")
            .flat()
            .selectExpr("*", *named(CENTS_EXPRESSIONS))
        )

    @cached_property
    def monthly_sales(self) -> DataFrame:
        """``gold_sales`` aggregated by month, region, category and channel. Checkpointed so the joins run once."""
        sales = self.gold_sales.selectExpr(
            "*", f"{month_start('order_date')} AS order_month"
        )
        return checkpointed(
            summarize(
                sales,
                ["order_month", "region", "product_category", "channel"],
                **TOTAL_MEASURES,
            )
        )

    @cached_property
    def region_sales(self) -> DataFrame:
        """Sales with a matching region, enriched with the region name and territory."""
        return self._star.flat(["region", "territory"]).selectExpr(
            "*", *named(CENTS_EXPRESSIONS)
        )

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self._star.products

    @cached_property
    def sales_model(self) -> MetricModel:
        """The shared metric model."""
        return sales_model(self._spark, self._folder)

    @cached_property
    def _star(self) -> SalesStar:
        return SalesStar.read(self._spark, self._folder).where(self._only)

    def __getitem__(self, name: str) -> DataFrame | MetricModel:
        if name not in self:
            raise KeyError(name)
        return getattr(self, name)

    def __contains__(self, name: object) -> bool:
        return name in self.NAMES

    def __iter__(self) -> Iterator[str]:
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)
