"""Exact monetary arithmetic using fixed-point integers.

Source tables store money as doubles representing two-decimal values. Summing doubles depends on row order,
and DECIMAL allocates an object per row. Row-level values are therefore computed as scaled BIGINTs (cents, or
ten-thousandths once a discount applies), and only group totals are converted to DECIMAL.

The helpers take and return Spark SQL expression strings, so the same expression works in a DataFrame, a saved
view and a materialized view definition.
"""

from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from tallyhouse.functions.text import quoted

LINE_REVENUE_SCALE = 4


def to_cents(amount: str) -> str:
    """Convert a two-decimal amount or fraction to integer hundredths."""
    return f"CAST(rint(({amount}) * 100) AS BIGINT)"


def from_units(units: str, places: int = 2) -> str:
    """Convert integer ``units`` to an exact decimal with scale ``places``."""
    return f"(({units}) * {Decimal(1).scaleb(-places):f})"


def gross_cents(quantity: str, price: str) -> str:
    """Return quantity times unit price, in cents."""
    return f"(({quantity}) * {to_cents(price)})"


def line_revenue(
    quantity: str,
    price: str,
    discount: str,
    unit: Literal["percent", "fraction", "amount"],
) -> str:
    """Return unrounded line revenue after discount, as an integer with scale ``LINE_REVENUE_SCALE``.

    Source feeds represent discounts differently, so ``unit`` specifies the format: an integer percentage (15), a
    fraction (0.15) or an amount deducted from the line.
    """
    gross = gross_cents(quantity, price)
    match unit:
        case "percent":
            return f"({gross} * (100 - ({discount})))"
        case "fraction":
            return f"({gross} * (100 - {to_cents(discount)}))"
        case "amount":
            return f"(({gross} - {to_cents(discount)}) * 100)"
    raise ValueError(f"unknown discount unit {unit!r}")


def round_to_cents(revenue: str) -> str:
    """Round a ``line_revenue`` value to integer cents, half away from zero."""
    return f"(({revenue} + IF({revenue} < 0, -50, 50)) DIV 100)"


def split_high_low_bits(units: str) -> tuple[str, str]:
    """Split integer ``units`` into high and low bits. Summing them separately gives 65,536 times the BIGINT range."""
    return f"shiftright({units}, 16)", f"(({units}) & 65535)"


def combine_high_low_bits(high: str, low: str) -> str:
    """Recombine the summed parts from ``split_high_low_bits`` into a DECIMAL number of units."""
    return f"(CAST({high} AS DECIMAL(19, 0)) * 65536 + {low})"


def total(units: str, places: int = 2) -> str:
    """Aggregate integer ``units`` into an exact decimal sum, or null if there are none. Per-row math uses BIGINT."""
    high, low = split_high_low_bits(units)
    return from_units(combine_high_low_bits(f"sum({high})", f"sum({low})"), places)


def rounded_ratio(dividend: str, divisor: str, places: int = 2) -> str:
    """Divide two exact numbers, rounding half away from zero. Return null for a zero divisor.

    Spark's decimal division already rounds, and double rounding can be off by one unit. Truncating the
    quotient to one extra decimal place with integer division avoids this.
    """
    truncated = from_units(
        f"({dividend}) * {10 ** (places + 1)} DIV ({divisor})", places + 1
    )
    return f"CASE WHEN ({divisor}) <> 0 THEN round({truncated}, {places}) END"


def percent(part: str, whole: str, places: int) -> str:
    """Return ``part`` as a rounded percentage of ``whole``. Pass sums, as averaging ratios gives the wrong margin."""
    return rounded_ratio(f"100 * ({part})", whole, places)


def mean(amount_cents: str) -> str:
    """Aggregate the non-null amounts into their mean, rounded to 2 decimal places."""
    return rounded_ratio(total(amount_cents), f"count({amount_cents})")


def ratio(dividend: str, divisor: str) -> str:
    """Return the unrounded quotient as a double, or null for a zero divisor."""
    return f"try_divide(double({dividend}), double({divisor}))"


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, which BI clients expect."""
    return df.selectExpr(
        *(
            (
                f"double({quoted(field.name)}) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
