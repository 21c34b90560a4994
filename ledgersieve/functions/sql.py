"""Safe quoting and helpers for using SQL expression strings with the DataFrame API."""

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any special characters."""
    identifier = "`" + column.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(identifier)})" if "${" in column else identifier


def deduplicate_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> Iterator[str]:
    """Yield case-insensitively unique column names, numbering collisions as in ``Memo (2)``."""
    seen = {name.casefold() for name in reserved}
    for name in names:
        candidate, suffix = name or "(empty)", 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.casefold())
        yield candidate


def literal(value: str | int | float | None) -> str:
    """Render a Python value as a SQL string, bigint, double or null literal."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return f"{value:d}L"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Spark applies variable substitution to "${name}", even inside string literals.
    return "'" + escaped.replace("${", "\\u0024{") + "'"


def array_of(values: Iterable[str | int | float]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, options: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate over literals, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def extend(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
