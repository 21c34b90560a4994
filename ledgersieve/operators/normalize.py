"""Parse columns of any type into the schema's types without raising errors or dropping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ledgersieve.functions import parsing
from ledgersieve.functions.sql import extend, quoted
from ledgersieve.schema import FIELD_TYPES, FIELDS

_PARSERS_BY_TYPE = {
    "string": parsing.stripped,
    "double": parsing.number,
    "bigint": parsing.whole_number,
    "boolean": parsing.boolean,
    "timestamp": parsing.instant,
}


def typed(field: str) -> str:
    """Return the name of the normalized column that rules read (trimmed, typed, null if invalid)."""
    if field not in FIELD_TYPES:
        raise ValueError(f"{field!r} is not a transaction field")
    return f"__{field}"


def is_missing(column: str, column_types: Mapping[str, str]) -> str:
    """Build a SQL predicate for a raw value that is null, blank or NaN, or an absent column."""
    if column not in column_types:
        return "true"
    if column_types[column] == "string":
        return parsing.is_blank(quoted(column))
    return f"({_nan_to_null(column, column_types[column])} IS NULL)"


def with_typed_values(
    transactions: DataFrame, fields: Iterable[str] = FIELDS
) -> DataFrame:
    """Add a normalized column alongside each raw field. Absent fields are added as nulls.

    Both columns are needed to distinguish missing values from invalid ones.
    """
    source_types = dict(transactions.dtypes)
    new_columns = {}
    for field in fields:
        target_type = FIELD_TYPES[field]
        source_type = source_types.get(field)
        if source_type is None:
            new_columns[typed(field)] = f"CAST(NULL AS {target_type})"
            # Spark would overwrite an existing column whose name differs only by case.
            if field not in map(str.lower, source_types):
                new_columns[field] = new_columns[typed(field)]
        elif source_type == target_type != "string":
            new_columns[typed(field)] = _nan_to_null(field, source_type)
        else:
            string_expr = (
                quoted(field)
                if source_type == "string"
                else f"string({_nan_to_null(field, source_type)})"
            )
            new_columns[typed(field)] = _PARSERS_BY_TYPE[target_type](string_expr)
    return extend(transactions, **new_columns)


def normalize(transactions: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Replace the given fields with their normalized values. Other columns pass through."""
    typed_cols = {field: typed(field) for field in fields}
    return extend(with_typed_values(transactions, typed_cols), **typed_cols).drop(
        *typed_cols.values()
    )


def _nan_to_null(column: str, source_type: str) -> str:
    quoted_name = quoted(column)
    return (
        f"nanvl({quoted_name}, NULL)"
        if source_type in ("float", "double")
        else quoted_name
    )
