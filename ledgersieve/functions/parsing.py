"""Strict parsers for dirty strings. Invalid input returns null and never fails the job.

Spark's built-in casts are too lenient for compliance data: they accept ``12d`` as a number and
``2025`` or ``03:15:00`` as a timestamp. Each parser therefore validates the format before casting.

Common formats take a fast path and are cast directly. All other formats are parsed inside a lambda,
which Spark interprets. That keeps them out of the generated code, which would otherwise exceed the
JVM's method size limit for compilation.
"""

from ledgersieve.functions.sql import let, literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_NUMBER = rf"[+-]?(?:{_DECIMAL}|(?i:inf|infinity))"
_ISO_8601 = (
    r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>[01]\d|2[0-3])"
    r"(?:(?<colon>:?)(?<minute>[0-5]\d)"
    r"(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<fraction>\d++))?)?)?"
    r"(?:Z|(?<sign>[+-])(?<zoneHour>[01]\d|2[0-3])(?::?(?<zoneMinute>[0-5]\d))?)?)?"
)

# Fast-path formats, which Spark casts correctly without preprocessing.
_PLAIN_NUMBER = r"-?\d++(?:\.\d++)?+"
_PLAIN_INTEGER = r"\d{1,15}+"
_PLAIN_TIME = (
    r"[1-9]\d{3}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+"
)
_PLAIN_ZONE = r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"


def stripped(text: str) -> str:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    # Trimming a set of characters is slow, so skip it when both ends are visible ASCII.
    ends = (text, f"substring({text}, -1)")
    is_trimmed = " AND ".join(f"{end} >= '!' AND {end} <= '~'" for end in ends)
    return f"IF({is_trimmed}, {text}, nullif({_trim_whitespace(text)}, ''))"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only Unicode whitespace. Never returns null."""
    return f"(({text} >= '!' AND {text} <= '~' OR {_trim_whitespace(text)} != '') IS NOT TRUE)"


def number(text: str) -> str:
    """Parse a double from decimal notation (``-1_250.5e2``) or ``inf``. ``nan`` returns null."""
    fallback = (
        f"IF({_full_match('bare', _NUMBER)}, {_cast_digits('bare', 'double')}, NULL)"
    )
    return f"""CASE
        WHEN {_full_match(text, _PLAIN_NUMBER)} THEN double({text})
        ELSE {let("bare", _trim_whitespace(text), fallback)}
    END"""


def whole_number(text: str) -> str:
    """Parse a bigint from a number whose nearest double is integral: ``22``, ``22.0``, ``1e3``."""
    value = _cast_digits("bare", "double")
    is_integer = f"{_full_match('bare', _NUMBER)} AND {value} % 1 = 0 AND {value} < {literal(2.0**63)}"
    fallback = f"IF({is_integer}, try_cast({value} AS bigint), NULL)"
    return f"""CASE
        WHEN {_full_match(text, _PLAIN_INTEGER)} THEN bigint({text})
        ELSE {let("bare", _trim_whitespace(text), fallback)}
    END"""


def boolean(text: str) -> str:
    """Parse a boolean from case-insensitive ``true`` or ``false``, or from ``1`` or ``0``."""
    value_map = "map('false', false, 'true', true, '0', false, '1', true)"
    return f"try_element_at({value_map}, lower({stripped(text)}))"


def instant(text: str) -> str:
    """Parse a timestamp from an ISO 8601 calendar date with optional time and offset.

    The offset defaults to UTC regardless of the session time zone. The time defaults to midnight.
    """
    fallback = (
        f"IF({_full_match('bare', _ISO_8601)}, {_parse_iso_timestamp('bare')}, NULL)"
    )
    return f"""CASE
        WHEN {_full_match(text, _PLAIN_TIME + _PLAIN_ZONE)} THEN try_cast({text} AS timestamp_ltz)
        WHEN {_full_match(text, _PLAIN_TIME)} THEN try_cast({text} || 'Z' AS timestamp_ltz)
        ELSE {let("bare", _trim_whitespace(text), fallback)}
    END"""


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A{pattern}\z")


def _full_match(text: str, pattern: str) -> str:
    return f"{text} RLIKE {_anchor_pattern(pattern)}"


def _cast_digits(text: str, spark_type: str) -> str:
    return f"try_cast(replace({text}, '_', '') AS {spark_type})"


def _parse_iso_timestamp(text: str) -> str:
    def extract(template: str) -> str:
        return (
            f"regexp_replace({text}, {_anchor_pattern(_ISO_8601)}, {literal(template)})"
        )

    # Only trailing components are optional, so rpad zero-fills them and truncates to microseconds.
    digits = f"rpad({extract('${year}${month}${day}${hour}${minute}${second}${fraction}')}, 20, '0')"
    normalized = f"regexp_replace({digits}, '(....)(..)(..)(..)(..)(..)(.+)', '$1-$2-$3 $4:$5:$6.$7Z')"
    offset = f"bigint({extract('${sign}0${zoneHour}')}) * 60 + int({extract('${sign}0${zoneMinute}')})"
    local_micros = f"unix_micros(try_cast({normalized} AS timestamp_ltz))"
    return f"timestamp_micros({local_micros} - ({offset}) * 60000000)"
