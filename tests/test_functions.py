"""Test the SQL expression helpers against exact arithmetic and hand-picked edge cases."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions import dates, money
from tallyhouse.functions.json_fields import parse_json_object, cast_json_value
from tallyhouse.functions.selections import (
    Between,
    stats_may_match,
    build_selection_predicate,
    selected,
)
from tallyhouse.functions.text import bucket, literal, quoted
from tests.support import assert_rows_equal


def values(df, expr):
    return [row[0] for row in df.selectExpr(expr).collect()]


def round_half_away_from_zero(number: Fraction, places: int) -> Decimal:
    unscaled = floor(abs(number) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if number >= 0 else -unscaled).scaleb(-places)


def test_total_avoids_floating_point_error(frame):
    amounts_df = frame(
        "amount DOUBLE", (0.1,), (0.2,), (-0.3,), (None,), (1.15,), (-1.15,)
    )
    assert values(amounts_df, money.total(money.to_cents("amount"))) == [0]


def test_total_avoids_bigint_overflow(frame):
    units_df = frame("units BIGINT", *[(2**63 - 1,)] * 5, (-3,))
    assert values(units_df, money.total("units")) == [
        Decimal(5 * (2**63 - 1) - 3) / 100
    ]


def test_total_and_mean_return_null_for_all_null_input(frame):
    nulls_df = frame("units BIGINT", (None,))
    assert tuple(
        nulls_df.selectExpr(money.total("units"), money.mean("units")).first()
    ) == (None, None)


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_exact_arithmetic(frame, places):
    rng = Random(places)
    pairs = [
        (rng.randint(-4000, 4000), rng.choice([-800, -7, 3, 40, 200, 2000]))
        for _ in range(300)
    ]
    # Just below the rounding midpoint, where double rounding would incorrectly round up.
    pairs.append((5 * 10**14 - 1, 10 ** (15 + places)))
    df = frame(
        "n DECIMAL(38, 2), d DECIMAL(38, 2)",
        *[(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs],
    )
    assert values(df, money.rounded_ratio("n", "d", places)) == [
        round_half_away_from_zero(Fraction(*pair), places) for pair in pairs
    ]


def test_zero_or_null_divisor_returns_null(frame):
    df = frame("n BIGINT, d BIGINT", (1, 0), (1, None), (None, 1))
    for expr in (
        money.ratio("n", "d"),
        money.rounded_ratio("n", "d"),
        money.percent("n", "d", 1),
    ):
        assert values(df, expr) == [None] * 3


@pytest.mark.parametrize(
    ("unit", "discount", "exact"),
    [
        ("percent", "50", "1.725"),
        ("fraction", "0.1D", "3.105"),
        ("amount", "0.45D", "3.00"),
    ],
)
def test_line_revenue_supports_each_discount_unit(spark, unit, discount, exact):
    revenue_expr = money.line_revenue("3", "1.15D", discount, unit)
    assert values(
        spark.range(1), money.from_units(revenue_expr, money.LINE_REVENUE_SCALE)
    ) == [Decimal(exact)]
    rounded = Decimal(exact).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert values(
        spark.range(1), money.from_units(money.round_to_cents(revenue_expr))
    ) == [rounded]
    assert values(
        spark.range(1), money.from_units(money.round_to_cents(f"(-{revenue_expr})"))
    ) == [-rounded]


def test_line_revenue_rejects_unknown_discount_unit():
    with pytest.raises(ValueError, match="permille"):
        money.line_revenue("1", "1", "1", "permille")


def test_identifiers_and_literals_escape_special_characters(spark):
    text = 'it\'s a \\ `test` "here"\n🙂 ${user.name} %_'
    row = spark.sql(f"SELECT {literal(text)} AS {quoted('a `b`.c')}").first()
    assert row.asDict() == {"a `b`.c": text}


def test_bucket_uses_exclusive_upper_bounds_and_last_label_for_null(frame):
    amounts_df = frame("amount DOUBLE", (-1.0,), (99.99,), (100.0,), (500.0,), (None,))
    assert values(amounts_df, bucket("amount", [100, 500], ["S", "M", "L"])) == [
        "S",
        "S",
        "M",
        "L",
        "L",
    ]
    with pytest.raises(ValueError):
        bucket("amount", [500, 100], ["S", "M", "L"])


def test_periods_are_half_open_intervals(frame):
    dates_df = frame(
        "d DATE",
        (date(2024, 9, 30),),
        (date(2024, 10, 1),),
        (date(2024, 12, 31),),
        (date(2025, 1, 1),),
    )
    assert values(dates_df, dates.in_quarter("d", 2024, 4)) == [
        False,
        True,
        True,
        False,
    ]
    assert values(dates_df, dates.in_year("d", 2024)) == [True, True, True, False]
    assert values(dates_df, dates.in_last_days("d", 7, date(2024, 10, 8))) == [
        False,
        True,
        True,
        True,
    ]
    assert (
        values(dates_df, dates.week_start("d"))
        == [date(2024, 9, 30)] * 2 + [date(2024, 12, 30)] * 2
    )


def test_in_last_days_defaults_to_current_date(spark):
    dates_df = spark.range(7, 9).selectExpr("date_sub(current_date(), int(id)) AS d")
    assert values(dates_df, dates.in_last_days("d", 7)) == [True, False]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(frame):
    valid = ["2024-02-29", " 20240229 ", "29/02/2024"]
    invalid = [
        "2024-2-29",
        "2023-02-29",
        "1500-02-29",
        "0000-01-01",
        "2024-02-29\n",
        "2024-02-29T00",
        "2024",
        "",
        None,
    ]
    df = frame("text STRING", *[(text,) for text in valid + invalid])
    assert values(df, dates.parse_date("text")) == [date(2024, 2, 29)] * len(valid) + [
        None
    ] * len(invalid)


@pytest.mark.parametrize(
    ("selection", "passing"),
    [
        ([], [1, 2, 3, None]),
        ([2], [2]),
        ([None], [None]),
        ([1, None], [1, None]),
        (Between(2), [2, 3]),
        (Between(1, 2), [1, 2]),
    ],
)
def test_selection_filters_rows(frame, selection, passing):
    df = frame("n INT", (1,), (2,), (3,), (None,))
    assert values(df.where(selected(col("n"), selection)), "n") == passing


@pytest.mark.parametrize("period", ["week", "month", "quarter", "year"])
@pytest.mark.parametrize("truncated", ["trunc(at, '{}')", "(DATE_TRUNC('{}', `at`))"])
def test_derived_range_predicate_preserves_rows_in_selected_period(
    spark, period, truncated
):
    hourly_df = spark.range(-100, 9000).selectExpr(
        "timestampadd(HOUR, id, TIMESTAMP '2024-01-01 00:59:00') AS at"
    )
    expr = truncated.format(period)
    selection = [date(2024, 1, 1)]
    predicate = build_selection_predicate(expr, selection)
    assert ">=" in str(predicate)
    assert_rows_equal(
        hourly_df.where(predicate), hourly_df.where(selected(F.expr(expr), selection))
    )


def test_selection_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        selected(col("region"), "North")


def test_min_max_stats_prune_only_non_matching_ranges(frame):
    stats_df = frame(
        "least INT, greatest INT, nulls INT", (1, 4, 0), (5, 9, 0), (None, None, 3)
    )

    def get_match_flags(selection):
        return [
            row[0]
            for row in stats_df.select(
                stats_may_match(*map(col, stats_df.columns), selection)
            ).collect()
        ]

    assert get_match_flags([4]) == [True, False, False]
    assert get_match_flags([0, None]) == [False, False, True]
    assert get_match_flags(Between(low=5)) == [False, True, False]
    assert get_match_flags([]) == [True, True, True]


# These payloads are synthetic, and most are intentionally malformed.
@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (' {"n": 1, "s": "\\u00e9 "}\n', (1, "é ")),
        ("{}", (None, None)),
        ('{"s": "}"}', (None, "}")),
        ('{"n": "1", "s": 1}', (None, None)),
        ('{"n": 1.0, "s": "x"}', (None, "x")),
        ('{"n": 2147483648, "s": "x"}', (None, "x")),
        ('{"N": 1, "inner": {"n": 1, "s": "x"}}', (None, None)),
        ('{"n": 1, "n": 1, "s": "x"}', (1, "x")),
        ('{"n": {"k": 1, "k": 2}, "s": "x"}', (None, "x")),
        ('{"n": 1, "seal": {}, "items": [], "_flaw": "x"}', (1, None)),
        ('{"n": 1} trailing', None),
        ('{"n": 1}]', None),
        ('{"n": 1},{"seal":0}]}', None),
        ('{"n": 1}}', None),
        ('{"s": "}', None),
        ("null}", None),
        ('""}', None),
        ("[]}", None),
        ('{"n": 1}],"more":[2', None),
        ('{"n": 1}],"items":[{},{"n": 2}', None),
        ('{"n": 1},{"n": 2}', None),
        ('{"n": 1,}', None),
        ('{"n": NaN}', None),
        ('{"n": 1, "other": tru}', None),
        ('{"n": 1, "other": "raw\ttab"}', None),
        ("{'n': 1}", None),
        ('[{"n": 1}]', None),
        ("null", None),
        ("", None),
        (None, None),
    ],
)
def test_json_parsing_is_strict(frame, payload, expected):
    parsed_df = frame("payload STRING", (payload,)).selectExpr(
        f"{parse_json_object('payload', ['n', 's'])} AS parsed"
    )
    struct_expr = f"struct({cast_json_value('parsed.n', 'int')}, {cast_json_value('parsed.s', 'string')})"
    assert values(parsed_df, f"IF(parsed IS NULL, NULL, {struct_expr})") == [expected]
