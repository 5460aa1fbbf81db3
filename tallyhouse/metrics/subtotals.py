"""Two-stage aggregation: pre-aggregate by the distinct-count key, then roll up to each grain."""

import re
from dataclasses import dataclass

from tallyhouse.operators.aggregates import NamedExpressions

_SUM_OR_COUNT = re.compile(
    r"\b(sum|count)\((?!\s*DISTINCT\b)[\w\s.*+-]+\)", re.IGNORECASE
)
_DISTINCT_COUNT = re.compile(
    r"\bcount\(\s*DISTINCT\s+(?:source\.)?(\w+)\s*\)", re.IGNORECASE
)
_ARITHMETIC = re.compile(r"(?:[\d\s.,()*/+-]|try_divide)*", re.IGNORECASE)


@dataclass(frozen=True)
class Subtotals:
    """Partial aggregates (``parts``) to compute per ``key``, and the ``measures`` rewritten in terms of them."""

    key: str
    parts: NamedExpressions
    measures: NamedExpressions


def split_measures(measures: NamedExpressions) -> Subtotals | None:
    """Split measures into partial and final aggregates.

    Return None unless they are arithmetic over simple sums, counts and the distinct count of exactly one column.
    """
    distinct_keys = {
        key for formula in measures.values() for key in _DISTINCT_COUNT.findall(formula)
    }
    residual_exprs = (
        _SUM_OR_COUNT.sub("", _DISTINCT_COUNT.sub("", formula))
        for formula in measures.values()
    )
    if len(distinct_keys) != 1 or not all(map(_ARITHMETIC.fullmatch, residual_exprs)):
        return None
    aliases = {}

    def rewrite_aggregate(match: re.Match) -> str:
        alias = aliases.setdefault(match[0], f"_part{len(aliases)}")
        return (
            f"sum({alias})"
            if match[1].lower() == "sum"
            else f"coalesce(sum({alias}), 0)"
        )

    measures = {
        name: _SUM_OR_COUNT.sub(rewrite_aggregate, formula)
        for name, formula in measures.items()
    }
    return Subtotals(
        distinct_keys.pop(), {alias: expr for expr, alias in aliases.items()}, measures
    )
