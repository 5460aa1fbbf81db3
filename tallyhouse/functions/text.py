"""Quoting and escaping of Spark SQL identifiers and literals."""

import re
from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a column or table name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build an escaped string literal for statements that cannot bind parameters, such as view definitions."""
    # Spark applies ${name} variable substitution even inside quotes, so escape that brace too.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def bucket(value: str, bounds: Sequence[float], labels: Sequence[str]) -> str:
    """Label ``value`` by ascending, exclusive upper bounds. Nulls and out-of-range values get the last label."""
    if not bounds or len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError("bucket needs ascending bounds and one more label than bounds")
    cases = " ".join(
        f"WHEN ({value}) < {bound} THEN {literal(label)}"
        for bound, label in zip(bounds, labels)
    )
    return f"CASE {cases} ELSE {literal(labels[-1])} END"
