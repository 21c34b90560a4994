"""Decode JSON validation requests into string fields, so that invalid values reach the rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.sql import extend, let, literal, named, quoted
from ledgersieve.operators.normalize import is_missing, typed, with_typed_values
from ledgersieve.operators.skew import with_running_sums
from ledgersieve.schema import FIELD_TYPES, FIELDS
from ledgersieve.storage import materialize

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches the end of a key and its numeric value. A quote right after a letter or digit always
# closes a string, so this cannot match inside one.
_KEY_AND_NUMBER_PATTERN = literal(
    r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}])'
)

# In valid JSON, captures everything up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = literal(
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
)


def read_json_files(
    spark: SparkSession, path: str, *, lines: bool = False
) -> DataFrame:
    """Read one request body per file or, with ``lines``, per non-blank line.

    Returns ``file_path``, a 1-based ``line_no`` (only with ``lines``) and ``body``, which is empty
    for an empty file. Bodies are not parsed yet, so malformed content cannot fail the read.
    """
    text_df = spark.read.text(path, wholetext=not lines, recursiveFileLookup=True)
    file_path = named(file_path=_normalize_uri_expr("_metadata.file_path"))
    if lines:
        position_cols = named(
            block="_metadata.file_block_start", line_id="monotonically_increasing_id()"
        )
        lines_df = materialize(
            text_df.select(*file_path, *position_cols, *named(body="value"))
        )
        numbered_df = with_running_sums(
            lines_df, ["file_path"], ["block", "line_id"], line_no="1"
        )
        return numbered_df.where("trim(body) != ''").select(
            "file_path", "line_no", "body"
        )
    empty_files_df = extend(_list_empty_files(spark, path), body="''")
    return text_df.select(*file_path, *named(body="value")).union(empty_files_df)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. The log is written at least once, and duplicates are identical."""
    return requests.distinct()


def decode_bodies(requests: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``decodable`` and a string column for each field of the JSON object in ``body``.

    A body is decodable if it is exactly one standard JSON object. Strings are unescaped, numbers
    keep their original formatting, and other values become compact JSON. Duplicate keys use the
    last value. Missing keys, JSON nulls and undecodable bodies produce null.
    """
    # Quote numbers before parsing, since Spark would otherwise reformat them (1.50 as 1.5).
    quoted_numbers_expr = (
        f"""regexp_replace(body, {_KEY_AND_NUMBER_PATTERN}, '$1"$2"')"""
    )
    # Spark also ignores text after the first value. To detect it, wrap the body in an array ending
    # in a sentinel that the body cannot forge, which is only reached after one complete value.
    sentinel = "string(xxhash64(body))"
    wrapped_expr = (
        f"""concat('[', {quoted_numbers_expr}, ',{{"__seal":"', {sentinel}, '"}}]')"""
    )
    array_schema = literal(f"array<{_build_string_schema([*fields, '__seal'])}>")
    items_expr = f"from_json({wrapped_expr}, {array_schema}, {_STRICT_JSON_OPTIONS})"
    object_expr = f"IF(size(items) = 2 AND get(items, 1).__seal = {sentinel}, get(items, 0), NULL)"
    parsed_df = extend(requests, __object=let("items", items_expr, object_expr))
    field_exprs = {field: _field_text_expr(field) for field in fields}
    return extend(parsed_df, decodable="__object IS NOT NULL", **field_exprs).drop(
        "__object"
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``decodable``, the typed fields, and ``unusable_fields`` (present but unparseable)."""
    decoded_df = decode_bodies(requests)
    dtypes = dict(decoded_df.dtypes)
    unusable_exprs = [
        f"IF({typed(name)} IS NULL AND NOT {is_missing(name, dtypes)}, '{name}', NULL)"
        for name, spark_type in FIELD_TYPES.items()
        if spark_type != "string"
    ]
    typed_cols = {field: typed(field) for field in FIELDS}
    unusable_fields_expr = f"concat_ws('|', {', '.join(unusable_exprs)})"
    return extend(
        with_typed_values(decoded_df),
        **typed_cols,
        unusable_fields=unusable_fields_expr,
    ).drop(*typed_cols.values())


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find zero-byte files through the file index, since Spark readers return no rows for them."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    array_seq_class = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    input_files = array_seq_class.unsafeWrapArray(files_df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    all_paths_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    non_empty_df = files_df.select(
        *named(file_path=_normalize_uri_expr("_metadata.file_path"))
    )
    return all_paths_df.select(*named(file_path=_normalize_uri_expr("value"))).subtract(
        non_empty_df
    )


def _normalize_uri_expr(uri: str) -> str:
    """Build SQL that normalizes ``file:///a`` to the equivalent ``file:/a``."""
    return f"regexp_replace({uri}, '^([^/]*:)///', '$1/')"


def _field_text_expr(field: str) -> str:
    """Build SQL that extracts a field as a string.

    Arrays and objects, which are rare, are parsed again with their numbers temporarily quoted and
    tagged with a marker, to preserve the original formatting.
    """
    text_expr = f"__object.{quoted(field)}"
    marker = "string(xxhash64(body))"
    marked_expr = f"""regexp_replace(body, {_NEXT_NUMBER_PATTERN}, concat('$1"', {marker}, '$2"'))"""
    compact_expr = f"from_json({marked_expr}, {literal(_build_string_schema([field]))}).{quoted(field)}"
    nested_expr = (
        f"""regexp_replace({compact_expr}, concat('"', {marker}, '([^"]*)"'), '$1')"""
    )
    return f"IF(startswith({text_expr}, '[') OR startswith({text_expr}, '{{'), {nested_expr}, {text_expr})"


def _build_string_schema(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{quoted(field)}: string' for field in fields)}>"
