"""Window expressions for time series with exact decimal values."""

from collections.abc import Sequence
from dataclasses import dataclass

from tallyhouse.functions.money import percent, rounded_ratio


@dataclass(frozen=True)
class TimeSeries:
    """Spark SQL window expression builder for a DataFrame with one row per ``keys`` and ``period``.

    Aggregate to that grain first, so each window holds at most one row per calendar day regardless of the number
    of fact rows. Window frames are row-based rather than date-based, so they skip over missing periods.
    """

    value: str
    period: str
    keys: Sequence[str] = ()

    def rolling_mean(self, periods: int) -> str:
        """Return the rounded mean of the last ``periods`` rows, including the current row. Early rows use fewer."""
        window = self._over(f"ORDER BY {self.period} ROWS {periods - 1} PRECEDING")
        return rounded_ratio(
            f"sum({self.value}) {window}", f"count({self.value}) {window}"
        )

    def running_total(self) -> str:
        """Return the cumulative sum through the current period."""
        return f"sum({self.value}) {self._over(f'ORDER BY {self.period} ROWS UNBOUNDED PRECEDING')}"

    def previous(self) -> str:
        """Return the previous row's value, or null for the first row."""
        return f"lag({self.value}) {self._over(f'ORDER BY {self.period}')}"

    def growth_pct(self, scale: int = 1) -> str:
        """Return the percentage change from the previous value, or null if that value is missing or zero."""
        return percent(f"{self.value} - {self.previous()}", self.previous(), scale)

    def mean(self) -> str:
        """Return the rounded mean of the whole series."""
        return rounded_ratio(self._sum, self._count)

    def gap_to_mean(self) -> str:
        """Return the value minus the unrounded mean, rounding only the result."""
        return rounded_ratio(f"{self.value} * {self._count} - {self._sum}", self._count)

    def exceeds_mean(self, factor: float) -> str:
        """Return a predicate for values strictly greater than ``factor`` times the unrounded mean."""
        return f"{self.value} * {self._count} > {float(factor)} * {self._sum}"

    @property
    def _sum(self) -> str:
        return f"sum({self.value}) {self._over()}"

    @property
    def _count(self) -> str:
        return f"count({self.value}) {self._over()}"

    def _over(self, window_spec: str = "") -> str:
        partition_clause = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"OVER ({partition_clause} {window_spec})"
