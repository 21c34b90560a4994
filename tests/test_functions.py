"""Tests for the SQL helpers against Python's parsing, formatting and exact arithmetic."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ledgersieve.functions import clock, money, parsing, ratios
from ledgersieve.functions.sql import literal, quoted
from tests.support import create_df, collect_rows, utc

INF = float("inf")
DATETIMES = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1))

# Each example triggers a Spark job, so generate only a few, each with many values.
bulk_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def many(strategy):
    return st.lists(strategy, min_size=150, max_size=150)


def evaluate(spark, sql: str, dtype: str, inputs) -> list:
    df = create_df(spark, f"x {dtype}", [(value,) for value in inputs])
    return [row[0] for row in collect_rows(df.coalesce(1).selectExpr(f"{sql} AS y"))]


def assert_parses(spark, parser, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, parser("x"), "string", cases))) == cases


def test_strips_only_unicode_whitespace(spark):
    unchanged = "\N{ZERO WIDTH SPACE}USD"
    cases = {None: None, "": None, "\t\xa0\n": None, " a b\N{EM SPACE}": "a b"}
    cases |= {unchanged: unchanged, "~~": "~~"}
    assert_parses(spark, parsing.stripped, cases)
    assert_parses(
        spark,
        parsing.is_blank,
        {text: stripped is None for text, stripped in cases.items()},
    )


def test_parses_numbers(spark):
    valid = {
        "12": 12,
        " 12.5\xa0": 12.5,
        "1e3": 1e3,
        "1_000.2_5": 1000.25,
        "+.5": 0.5,
        "7.": 7,
    }
    valid |= {"inf": INF, "-INFINITY": -INF, "1e999": INF, "1E-2": 0.01}
    invalid = [None, "", ".", "nan", "1,000", "1d", "0x1p3", "true"]
    invalid += ["_1", "1__0", "1_.0", "1e", "- 1"]
    invalid += ["\N{FULLWIDTH DIGIT ONE}", "1\n2"]
    assert_parses(spark, parsing.number, valid | dict.fromkeys(invalid))


def test_parses_integers(spark):
    valid = {
        "22": 22,
        "0022": 22,
        "22.0": 22,
        " -3": -3,
        "2e1": 20,
        "1_0": 10,
        "-0.0": 0,
    }
    valid |= {str(2**53 + 1): 2**53, str(-(2**63)): -(2**63)}
    invalid = [
        None,
        "22.5",
        "inf",
        "nan",
        "1e19",
        "-1e19",
        str(2**63 - 1),
        f"{2**63}.0",
        "3 days",
    ]
    assert_parses(spark, parsing.whole_number, valid | dict.fromkeys(invalid))


def test_parses_booleans(spark):
    cases = {"True": True, " 1": True, "FALSE": False, "0": False}
    cases |= dict.fromkeys(["yes", "1.0", None])
    assert_parses(spark, parsing.boolean, cases)


def test_parses_timestamps(spark):
    valid = {
        "2025-03-07": "2025-03-07T00:00",
        "20250307": "2025-03-07T00:00",
        "2025-03-07T14": "2025-03-07T14:00",
        "2025-03-07 14:30Z": "2025-03-07T14:30",
        " 20250307T143005Z\t": "2025-03-07T14:30:05",
        "2025-03-09 02:30:00": "2025-03-09T02:30",
        "2025-03-07T14:30:05,123456999": "2025-03-07T14:30:05.123456",
        "2025-03-07T23:15:00-04:00": "2025-03-08T03:15",
        "2025-03-07T00:10-0030": "2025-03-07T00:40",
        "2025-03-07T14+23": "2025-03-06T15:00",
        "2024-02-29T00:00:00Z": "2024-02-29T00:00",
        "0999-12-31T00:00:00Z": "0999-12-31T00:00",
    }
    invalid = [
        "2025",
        "2025-3-7",
        "2025-0307",
        "03:15:00",
        "07/03/2025 14:30",
        "1741357800",
        None,
    ]
    invalid += [
        "2025-02-30",
        "2025-02-29T10:00:00Z",
        "0000-01-01",
        "2025-W10-5",
        "2025-03-07Z",
    ]
    invalid_times = ("", "24:00", "23:59:60", "10:00:00 UTC", "10+24", "10.5")
    invalid += [f"2025-03-07T{time}" for time in invalid_times]
    cases = {text: utc(expected) for text, expected in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, parsing.instant, cases)


@bulk_settings
@given(many(st.text("0123456789_.eE+- ", max_size=7)))
def test_number_parsing_matches_python(spark, texts):
    def parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert evaluate(spark, parsing.number("x"), "string", texts) == list(
        map(parse_float, texts)
    )


@bulk_settings
@given(many(st.tuples(DATETIMES, st.integers(-1439, 1439))))
def test_timestamps_with_offsets_are_normalized_to_utc(spark, pairs):
    timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))) for ts, offset in pairs
    ]
    ts_expr = parsing.instant("x")
    struct_expr = f"struct({ts_expr}, {clock.utc_date(ts_expr)}, {clock.utc_hour(ts_expr)}, {clock.format_iso_timestamp(ts_expr)})"
    results = evaluate(
        spark, struct_expr, "string", [ts.isoformat() for ts in timestamps]
    )
    for actual, ts in zip(results, timestamps, strict=True):
        utc_ts = ts.astimezone(UTC)
        iso_text = utc_ts.isoformat(timespec="seconds").replace("+00:00", "Z")
        assert list(actual.values()) == [utc_ts, utc_ts.date(), utc_ts.hour, iso_text]
        assert clock.format_utc_date(clock.epoch_micros(ts)) == str(utc_ts.date())


@pytest.mark.parametrize("decimals", [0, 2])
def test_money_formatting_rounds_from_exact_value(spark, decimals):
    rng = random.Random(5)
    amounts = [0.0, -0.0, -0.001, 0.005, 0.125, 0.5, 2.675, 50_000.5, 50_001.5]
    amounts += [1e15 + 0.125, INF, -INF]
    amounts += [1e13, 1e18, 2.0**63, 1e23, -1e300, 1.7976931348623157e308, 5e-324]
    amounts += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-4, 40) for _ in range(600)]
    amounts += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(2000)]
    formatted = evaluate(spark, money.spelled("x", decimals), "double", amounts)
    assert formatted == [f"{amount:,.{decimals}f}" for amount in amounts]


def test_exact_sum_avoids_floating_point_error(spark):
    amounts = [0.1] * 3 + [49_999.7]
    assert evaluate(spark, money.exact_sum("x"), "double", amounts) == [50_000.0]
    assert evaluate(spark, money.exact_sum("x"), "double", [9e14, 0.01, -9e14]) == [
        0.01
    ]
    assert evaluate(
        spark, money.exact_sum("x"), "double", [4e-7, 6e-7, -1.0000016]
    ) == [-1.000001]


def test_exact_sum_handles_extreme_and_null_values(spark):
    assert evaluate(spark, money.exact_sum("x"), "double", [1e300, 5.0]) == [1e300]
    assert evaluate(spark, money.exact_sum("x"), "double", [INF, 5.0]) == [INF]
    assert evaluate(spark, money.exact_sum("x"), "double", [None]) == [None]


@pytest.mark.parametrize(
    "amounts", [[0.014999, 0, 0], [-0.015, 0, 0], [1.0, 0.01], [-0.014999, 0, 0]]
)
def test_mean_avoids_double_rounding(spark, amounts):
    exact_mean = sum(Decimal(str(amount)) for amount in amounts) / len(amounts)
    mean_expr = money.mean_to_cents(money.total("x"), "count(x)")
    expected = float(exact_mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert evaluate(spark, mean_expr, "double", amounts) == [expected]


def test_percentages_round_from_exact_fraction(spark):
    numerators = range(0, 20_000, 7)
    half_even = evaluate(
        spark, ratios.percent_half_even("x", "20000", 2), "bigint", numerators
    )
    assert half_even == [float(round(Fraction(n, 200), 2)) for n in numerators]
    half_up = evaluate(
        spark, ratios.percent_half_up("x", "20000", 1), "bigint", numerators
    )
    assert half_up == [
        math.floor(Fraction(n, 20) + Fraction(1, 2)) / 10 for n in numerators
    ]


@pytest.mark.parametrize(
    "text", ["it's", "a\\b\\", "${spark.master}", "`; --", "\n\xe9%_\\%"]
)
def test_escapes_special_characters_in_literals_and_identifiers(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
    assert spark.range(1).toDF(text).selectExpr(f"{quoted(text)} + 1").first()[0] == 1


def test_currency_conversion_rounds_amount_and_rate_at_any_magnitude(spark):
    def round_half_up(number, places):
        return Decimal(str(number)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)

    amounts = [0.0250004, -0.0000005, 1234.5678905, 3e15 + 1, 7e31, -2e40]
    rates = [2e6, 4e-11, 0.0163934426, 0.49999999995, 123456789.123456, 5e29]
    pairs = [(amount, rate) for amount in amounts for rate in rates]
    with localcontext(prec=200):
        expected = [
            float(round_half_up(round_half_up(a, 6) * round_half_up(r, 10), 6))
            for a, r in pairs
        ]
    df = create_df(
        spark, "amount double, rate double", [*pairs, (-INF, 4e-11), (None, 2.0)]
    )
    actual = [
        usd for (usd,) in df.selectExpr(money.converted("amount", "rate")).collect()
    ]
    assert actual[-2:] == [-INF, None]
    for usd, exact in zip(actual, expected):
        assert usd == (exact if abs(exact) < 1e22 else pytest.approx(exact, rel=1e-15))
