"""Predicates for user filter selections. Selected values are passed as literals, never interpolated into SQL."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_
from types import NoneType
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


@dataclass(frozen=True)
class Between:
    """An inclusive range of non-null values. Omit ``low`` or ``high`` to leave that side unbounded."""

    low: Any = None
    high: Any = None


Selection = Between | Sequence[Any]

_MAX_DAYS_PER_PERIOD = {"week": 7, "month": 31, "quarter": 92, "year": 366}
_YEAR_PATTERN = re.compile(r"\(*year\(+(?P<day>[\w.`]+)\)+", re.IGNORECASE)
_DATE_TRUNC_PATTERN = re.compile(
    r"""\(* (?: trunc\( (?:date\()? (?P<day>[\w.`]+) \)?, \s* '(?P<period>week|month|quarter|year)' \)
              | date_trunc\( '(?P<unit>week|month|quarter|year)', \s* (?P<time>[\w.`]+) \) ) \)*""",
    re.VERBOSE | re.IGNORECASE,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def selected(column: Column, selection: Selection) -> Column:
    """Test a column against a selection. An empty list matches all rows; otherwise null requires a listed None."""
    if isinstance(selection, Between):
        return _overlaps(column, column, selection)
    values, include_null = _split_null_selection(selection)
    if not selection:
        return lit(True)
    in_list = column.isin([_to_literal(value) for value in values])
    return in_list | column.isNull() if include_null else in_list


def build_selection_predicate(expression: str, selection: Selection) -> Column:
    """Build the ``selected`` predicate for a Spark SQL expression string.

    Predicates on a date's year or on a truncated date cannot be pushed down to the Parquet scan. For those, add
    date range predicates covering the selected periods so the scan can skip data outside them.
    """
    condition = selected(expr(expression), selection)
    if (
        (year_match := _YEAR_PATTERN.fullmatch(expression))
        and not isinstance(selection, Between)
        and selection
    ):
        if all(
            type(value) is int and date.min.year <= value < date.max.year
            for value in selection
        ):
            year_range = Between(
                date(min(selection), 1, 1), date(max(selection) + 1, 1, 1)
            )
            return condition & selected(expr(year_match["day"]), year_range)
    trunc_match = _DATE_TRUNC_PATTERN.fullmatch(expression)
    if (
        not trunc_match
        or isinstance(selection, Between)
        or {type(value) for value in selection} - {NoneType} != {date}
    ):
        return condition
    date_col = expr(trunc_match["day"] or trunc_match["time"])
    period_length = timedelta(
        _MAX_DAYS_PER_PERIOD[(trunc_match["period"] or trunc_match["unit"]).lower()]
    )
    ranges = []
    for period_start in sorted(filter(None, selection)):
        start = (
            ranges.pop().low
            if ranges and period_start <= (ranges[-1].high or period_start)
            else period_start
        )
        ranges.append(
            Between(
                start,
                (
                    period_start + period_length
                    if period_start < date.max - period_length
                    else None
                ),
            )
        )
    null_checks = [date_col.isNull()] if None in selection else []
    return condition & any_of(
        [*(selected(date_col, date_range) for date_range in ranges), *null_checks]
    )


def stats_may_match(
    min_value: Column, max_value: Column, null_count: Column, selection: Selection
) -> Column:
    """Test whether rows with the given min, max and null count statistics could match the selection."""
    if isinstance(selection, Between):
        return _overlaps(min_value, max_value, selection)
    values, include_null = _split_null_selection(selection)
    if not selection:
        return lit(True)
    in_range = any_of(
        _overlaps(min_value, max_value, Between(value, value)) for value in values
    )
    return in_range | (null_count > 0) if include_null else in_range


def _to_literal(value: Any) -> Column:
    # Pass dates as strings: conversion to the JVM uses the legacy calendar, which can shift dates before 1583.
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)


def _split_null_selection(selection: Sequence[Any]) -> tuple[list[Any], bool]:
    if isinstance(selection, str):
        raise TypeError(f"a selection is a list of values; write [{selection!r}]")
    return [value for value in selection if value is not None], None in selection


def _overlaps(min_value: Column, max_value: Column, bounds: Between) -> Column:
    conditions = [min_value.isNotNull()]
    if bounds.low is not None:
        conditions.append(max_value >= _to_literal(bounds.low))
    if bounds.high is not None:
        conditions.append(min_value <= _to_literal(bounds.high))
    return all_of(conditions)
