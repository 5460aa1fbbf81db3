"""Spark SQL date expression builders, independent of the session time zone and locale."""

from datetime import date, timedelta


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc(date({date_expr}), 'month')"


def week_start(date_expr: str) -> str:
    """Truncate a date to the Monday on or before it."""
    return f"trunc(date({date_expr}), 'week')"


def quarter_label(date_expr: str) -> str:
    """Format a date's quarter as 'Q1' to 'Q4'."""
    return f"concat('Q', quarter({date_expr}))"


def on_or_after(date_expr: str, start: date) -> str:
    """Build a predicate for dates on or after ``start``."""
    return f"{date_expr} >= DATE '{start.isoformat()}'"


def in_period(date_expr: str, start: date, end: date) -> str:
    """Build a predicate for dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (
        f"({on_or_after(date_expr, start)} AND {date_expr} < DATE '{end.isoformat()}')"
    )


def in_year(date_expr: str, year: int) -> str:
    """Build a range predicate for a year. Unlike ``year(col) = 2024``, it is pushed down to the Parquet scan."""
    return in_period(date_expr, date(year, 1, 1), date(year + 1, 1, 1))


def in_quarter(date_expr: str, year: int, quarter: int) -> str:
    """Build a predicate for dates in a calendar quarter, numbered 1 to 4."""
    end = date(year + 1, 1, 1) if quarter == 4 else date(year, 3 * quarter + 1, 1)
    return in_period(date_expr, date(year, 3 * quarter - 2, 1), end)


def in_month(date_expr: str, start: date) -> str:
    """Build a predicate for dates in the month beginning on ``start``."""
    return f"({on_or_after(date_expr, start)} AND {date_expr} < add_months(DATE '{start.isoformat()}', 1))"


def in_last_days(date_expr: str, days: int, as_of: date | None = None) -> str:
    """Build a predicate for dates on or after ``as_of`` (today by default) minus ``days``, with no upper bound."""
    if as_of is None:
        return f"{date_expr} >= date_sub(current_date(), {days:d})"
    return on_or_after(date_expr, as_of - timedelta(days))


def parse_date(expr: str) -> str:
    """Parse a yyyy-MM-dd, yyyyMMdd or dd/MM/yyyy string as a date, yielding null for anything else.

    The format is validated first because Spark's parsers also accept forms such as '2021-7-4', and raise an
    error for dates that exist only in the Julian calendar.
    """
    expr = f"trim({expr})"
    iso_expr = rf"""CASE
        WHEN {expr} RLIKE r'\A\d{{4}}-\d\d-\d\d\z' THEN {expr}
        WHEN {expr} RLIKE r'\A\d{{8}}\z' THEN regexp_replace({expr}, '(....)(..)(..)', '$1-$2-$3')
        WHEN {expr} RLIKE r'\A\d\d/\d\d/\d{{4}}\z' THEN regexp_replace({expr}, '(..)/(..)/(....)', '$3-$2-$1')
    END"""
    return f"try_cast(regexp_extract({iso_expr}, '^(?!0000).*', 0) AS DATE)"
