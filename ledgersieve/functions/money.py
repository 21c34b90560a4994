"""Exact aggregation and display formatting of monetary amounts stored as doubles.

Floating-point sums depend on row order, so a validation result near a limit could change between
runs. A *money* value is therefore a struct of two integer-valued fields that are summed separately:
``units``, the amount rounded to the nearest integer, and ``millionths``, the remainder.

``units`` is a double, which adds integers exactly up to 9e15 and, unlike a decimal, accepts larger
or infinite amounts without an overflow error. It also sums faster.
"""

from ledgersieve.functions.sql import literal

MONEY_TYPE = "struct<units: double, millionths: bigint>"

_INFINITY = literal(float("inf"))


def finite_or_null(amount: str) -> str:
    """Return the amount, or null if it is NaN or infinite."""
    return f"IF(abs({amount}) < {_INFINITY}, {amount}, NULL)"


def finite_positive_or_zero(amount: str) -> str:
    """Return the amount if it is finite and positive, else 0."""
    return f"IF({amount} > 0 AND {amount} < {_INFINITY}, {amount}, 0)"


def contribution(amount: str) -> str:
    """Return a transaction's contribution to the daily total: its amount if positive, else 0."""
    return f"IF({amount} > 0 AND NOT isnan({amount}), {amount}, 0)"


def parts(amount: str) -> dict[str, str]:
    """Split an amount, rounded to six decimals, into units and millionths. Nulls propagate."""
    remainder = f"nanvl({amount} - rint({amount}), 0)"
    return {
        "units": f"rint({amount})",
        "millionths": f"bigint(rint({remainder} * 1e6))",
    }


def from_parts(units: str, millionths: str) -> str:
    """Build a money struct from its two fields."""
    return f"named_struct('units', {units}, 'millionths', {millionths})"


def total(amount: str) -> str:
    """Sum amounts into a money struct."""
    return from_parts(*(f"sum({part})" for part in parts(amount).values()))


def sum_money(money: str, over: str = "") -> str:
    """Sum money structs as an aggregate, or as a window function if ``over`` is given."""
    return from_parts(f"sum({money}.units) {over}", f"sum({money}.millionths) {over}")


def exact_sum(amount: str) -> str:
    """Sum amounts exactly and return a double, or null if there are none."""
    return parts_to_double(*(f"sum({part})" for part in parts(amount).values()))


def value(money: str) -> str:
    """Convert a money struct to the nearest double."""
    return parts_to_double(f"{money}.units", f"{money}.millionths")


def parts_to_double(units: str, millionths: str) -> str:
    """Combine units and millionths into the nearest double."""
    # While the total in millionths fits exactly in a double, a single division rounds only once.
    exact = f"({units} * 1e6 + {millionths}) / 1e6"
    return f"IF(abs({units}) < 4e9, {exact}, {units} + {millionths} / 1e6)"


def as_decimal(money: str) -> str:
    """Convert a money struct to a decimal, or null if it is too large to be exact."""
    units = f"bigint(IF(abs({money}.units) < 9e15, {money}.units, NULL))"
    return f"({units} + {money}.millionths * 0.000001)"


def to_cents(money: str) -> str:
    """Convert a money struct to a double, rounded half away from zero to two decimals."""
    return f"coalesce(double(round({as_decimal(money)}, 2)), {money}.units)"


def mean_to_cents(money: str, count: str) -> str:
    """Divide a money struct by a count, rounding as in ``to_cents``."""
    # Decimal division rounds too. Dropping the remainder first avoids rounding twice.
    dividend = f"{as_decimal(money)} - try_mod({as_decimal(money)}, {count} * 0.000001)"
    exact = f"double(round(try_divide({dividend}, {count}), 2))"
    return f"coalesce({exact}, try_divide({money}.units, {count}))"


def converted(amount: str, rate: str) -> str:
    """Multiply an amount (scale 6) by a rate (scale 10), rounding half away from zero to scale 6.

    Falls back to a double only for a factor or product that overflows a decimal; at that magnitude
    there are no fractional digits to round. Infinite amounts are returned unchanged.
    """
    factors = (
        f"try_cast({amount} AS decimal(38, 6))",
        f"try_cast({rate} AS decimal(38, 10))",
    )
    exact = f"double(round(try_multiply({', '.join(factors)}), 6))"
    fallback = f"coalesce(double({factors[0]}), {amount}) * coalesce(double({factors[1]}), {rate})"
    return f"IF(abs({amount}) = {_INFINITY}, {amount}, coalesce({exact}, {fallback}))"


def spelled(amount: str, decimals: int) -> str:
    """Format a double with thousands separators, rounding its exact value half to even.

    Infinities become ``inf`` or ``-inf``. ``format_number`` preserves only 17 significant digits of
    a double, so it is used directly only where that precision is sufficient.
    """
    decimal_expr = f"CAST(bigint({amount}) AS decimal(19, 0)) + CAST({amount} % 1 AS decimal(9, 9))"
    zeros = "." + "0" * decimals if decimals else ""
    return f"""CASE
        WHEN abs({amount}) < 1e13 THEN format_number({amount}, {decimals})
        WHEN abs({amount}) < 1e18 THEN format_number({decimal_expr}, {decimals})
        WHEN abs({amount}) = {_INFINITY} THEN IF({amount} < 0, '-inf', 'inf')
        ELSE concat(IF({amount} < 0, '-', ''), {_format_large_double(f"abs({amount})")}, '{zeros}')
    END"""


def _format_large_double(magnitude: str) -> str:
    """Format a large double by repeatedly doubling its mantissa in little-endian base 1000."""
    exponent = f"(int(log2({magnitude})) - 55)"
    mantissa = f"format_number(bigint({magnitude} / pow(2, {exponent})), 0)"
    digit_groups = f"CAST(reverse(split({mantissa}, ',')) AS array<int>)"
    scaled_groups = f"""aggregate(
        sequence(1, {exponent}),
        concat({digit_groups}, array_repeat(0, int({exponent} / 9) + 1)),
        (digits, step) -> transform(
            digits, (part, i) -> part * 2 % 1000 + IF(get(digits, i - 1) >= 500, 1, 0)))"""
    padded_groups = (
        f"transform(reverse({scaled_groups}), part -> lpad(string(part), 3, '0'))"
    )
    return f"trim(LEADING '0,' FROM array_join({padded_groups}, ','))"
