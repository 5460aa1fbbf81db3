"""Format values for display according to the ``format`` entries of a metric model."""

from collections.abc import Mapping
from typing import Any

from tallyhouse.functions.text import literal

CURRENCY_SYMBOLS = {"USD": "$", "EUR": "€", "GBP": "£", "JPY": "¥"}

# Date format names supported in metric models, mapped to Spark datetime patterns.
DATE_PATTERNS = {
    "locale_short_month": "MMM yyyy",
    "locale_long_month": "MMMM yyyy",
    "year_month": "yyyy-MM",
    "year_month_day": "yyyy-MM-dd",
}


def formatted(expr: str, format_spec: Mapping[str, Any] | None) -> str:
    """Build a Spark SQL expression that formats ``expr`` as a string according to ``format_spec``.

    Nulls are preserved, and values that round to zero have no minus sign.
    """
    if format_spec is None:
        return f"string({expr})"
    scale = format_spec.get("decimal_places", 2)
    scale = int(scale["places"] if isinstance(scale, Mapping) else scale)
    decimal_expr = f"CAST({expr} AS DECIMAL(38, 18))"
    match format_spec.get("type"):
        case "date":
            return f"date_format({expr}, '{DATE_PATTERNS[format_spec.get('date_format', 'year_month_day')]}')"
        case "percentage":
            return f"concat(CAST(round({decimal_expr}, {scale + 2}) * 100 AS DECIMAL(38, {scale})), '%')"
        case "number":
            return f"format_number(round({decimal_expr}, {scale}), {scale})"
        case "currency":
            currency = format_spec.get("currency_code", "USD")
            amount = f"round({decimal_expr}, {scale})"
            symbol = literal(CURRENCY_SYMBOLS.get(currency, f"{currency} "))
            return f"concat(IF({amount} < 0, '-', ''), {symbol}, format_number(abs({amount}), {scale}))"
    raise ValueError(f"unknown format type {format_spec.get('type')!r}")
