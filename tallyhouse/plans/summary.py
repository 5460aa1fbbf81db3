"""Physical plan summaries covering the scans, joins and shuffles that determine performance at scale."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Scan:
    """The location, read schema, pushed filters and partition filters of a file scan."""

    location: str
    read_schema: str
    pushed_filters: str
    partition_filters: str


@dataclass(frozen=True)
class PlanSummary:
    """The file scans and operator names of a physical plan."""

    scans: list[Scan]
    operators: list[str]

    @property
    def joins(self) -> list[str]:
        """The strategy of each join."""
        return [
            name
            for name in self.operators
            if name.endswith("Join") or name == "CartesianProduct"
        ]

    @property
    def shuffles(self) -> int:
        """The number of shuffle exchanges."""
        return self.operators.count("Exchange")

    def __str__(self) -> str:
        lines = [f"{self.shuffles} shuffles; joins: {', '.join(self.joins) or 'none'}"]
        for scan in self.scans:
            lines += [
                f"scan {scan.location}",
                f"  columns {scan.read_schema}",
                f"  filters {scan.pushed_filters}",
            ]
        return "\n".join(lines)


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize ``df.explain("formatted")``. Adaptive query execution may still change this plan at runtime."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df.select("*")._jdf.queryExecution(), "formatted"
    )
    nodes = re.findall(r"^\(\d+\) (\w+).*\n((?:.+\n?)*)", plan, re.MULTILINE)

    def extract_field(details: str, name: str) -> str:
        return "".join(re.findall(rf"^{name}: (.*)$", details, re.MULTILINE))

    scans = [
        Scan(
            *(
                extract_field(details, name)
                for name in (
                    "Location",
                    "ReadSchema",
                    "PushedFilters",
                    "PartitionFilters",
                )
            )
        )
        for operator, details in nodes
        if operator == "Scan" and "Location:" in details
    ]
    return PlanSummary(scans, [operator for operator, _ in nodes])
