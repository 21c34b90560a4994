"""Read CSV deliveries into one table of string columns, mapping cells by each file's own header."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.sql import (
    array_of,
    deduplicate_names,
    extend,
    is_in,
    literal,
    named,
)
from ledgersieve.schema import FIELDS, RESULT_COLUMNS
from ledgersieve.sizing import try_broadcast
from ledgersieve.sources.csv_records import BLOCK, CsvRecords

# Metadata columns that the reader adds to each record.
RECORD_COLUMNS = (
    "file_id",
    "file_name",
    "file_path",
    "record_no",
    "malformed",
    "record_text",
)

# Delivery order: by delivery number, then by path, then by position within the file.
RECORD_ORDER = ("file_id", "file_path", "record_no")

# Disambiguate duplicate header names by appending their column position.
_UNIQUE_HEADER_NAMES_SQL = """transform(header, (name, i) ->
    IF(array_position(header, name) = i + 1, name, concat(name, ' (column ', i + 1, ')')))"""


def read_csv_files(
    spark: SparkSession,
    paths: str | Iterable[str],
    columns: Sequence[str] | None = None,
    missing: Sequence[str] = (),
    *,
    extras: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the CSV files in ``paths``, one row per record. See ``csv_records`` for the dialect.

    ``columns`` defaults to all header names from files that have records, with no limit on their
    number. A cell is null if it is empty, matches a value in ``missing``, or is absent from its
    record or file. ``record_no`` starts at 1 in each file. A record with more cells than its
    header, or with an unclosed quote, is ``malformed``: its columns are null and ``record_text``
    holds the raw text. See ``file_identity_exprs`` for ``file_id`` and ``file_name``.

    Names that collide with reader or result columns get the prefix ``input_``, and names that
    differ from another only by case get a numeric suffix. If ``extras`` is true, an ``extras``
    column lists the name and value of every non-empty cell that is not mapped to a column.

    A large file is split across tasks unless one of its cells contains a line break. In that case,
    a single task splits it into records, and all later steps run in parallel. With
    ``multiline=False``, every line is a record.
    """
    records = CsvRecords.read(
        spark, [paths] if isinstance(paths, str) else paths, multiline
    )
    headers_df = extend(records.headers(), names=_UNIQUE_HEADER_NAMES_SQL)
    if columns is None:
        columns = _collect_header_names(headers_df)

    # Resolve column positions once per header rather than once per record.
    columns_expr = f"CAST({array_of(columns)} AS array<string>)"
    layout_exprs = {
        **file_identity_exprs("file_path"),
        "positions": f"transform({columns_expr}, name -> int(array_position(names, name)) - 1)",
        "width": "size(header)",
    }
    if extras:
        indexed_header = (
            "transform(header, (name, i) -> named_struct('name', name, 'i', i))"
        )
        is_mapped = is_in("names[h.i]", columns)
        layout_exprs["unbound"] = (
            f"sort_array(filter({indexed_header}, h -> NOT {is_mapped}))"
        )
    layouts_df = extend(headers_df, **layout_exprs).drop("header", "names")
    broadcast_df = try_broadcast(layouts_df)
    data_df = records.texts.join(
        layouts_df if broadcast_df is None else broadcast_df, BLOCK
    ).where("place > origin")

    value_exprs = {
        name: _cell_value_expr(i, missing)
        for i, name in enumerate(_disambiguate_column_names(columns))
    }
    if extras:
        extra_cells = "transform(unbound, h -> named_struct('name', h.name, 'value', get(cells, h.i)))"
        value_exprs["extras"] = (
            f"filter({extra_cells}, cell -> cell.value != end_mark AND NOT malformed)"
        )
    return records.with_cells(data_df).select(
        "file_id",
        "file_name",
        "file_path",
        *named(record_no="place - origin", **value_exprs),
        "malformed",
        *named(record_text="IF(malformed, text, NULL)"),
    )


def file_identity_exprs(path_expr: str) -> dict[str, str]:
    """Return SQL expressions that derive ``file_id`` and ``file_name`` from a file's URI.

    A file named ``<number>__<name>`` is delivery ``number`` of the percent-encoded ``name``, so one
    folder can hold several deliveries with the same name. Any other file has a null ``file_id``.
    """
    basename = f"url_decode(replace(substring_index({path_expr}, '/', -1), '+', '%2B'))"
    pattern = literal(r"(?s)\A(-?\d+)__(.*)\z")
    decoded_name = (
        f"try_url_decode(replace(regexp_extract({basename}, {pattern}, 2), '+', '%2B'))"
    )
    return {
        "file_id": f"try_cast(nullif(regexp_extract({basename}, {pattern}, 1), '') AS bigint)",
        "file_name": f"coalesce(IF({basename} RLIKE {pattern}, {decoded_name}, NULL), {basename})",
    }


def _collect_header_names(headers_df: DataFrame) -> list[str]:
    names_df = (
        headers_df.selectExpr(
            "file_path", "posexplode_outer(names) AS (position, name)"
        )
        .groupBy("name")
        .agg(*named(first="min(struct(file_path, position))"))
    )
    return [row.name for row in sorted(names_df.collect(), key=lambda row: row.first)]


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Resolve name collisions. If names differ only by case, the lowercase one is unchanged."""
    reserved = (*RECORD_COLUMNS, *RESULT_COLUMNS, "extras")
    extra_names = sorted(
        (name for name in names if name not in FIELDS), key=lambda n: n != n.lower()
    )
    candidates = (
        f"input_{n}" if n.lower() in reserved or n.startswith("__") else n
        for n in extra_names
    )
    rename_map = dict(
        zip(extra_names, deduplicate_names(candidates, FIELDS), strict=True)
    )
    return [rename_map.get(name, name) for name in names]


def _cell_value_expr(column_index: int, missing: Sequence[str]) -> str:
    cell = f"get(cells, positions[{column_index}])"
    return f"IF(malformed OR {cell} = end_mark OR {is_in(cell, missing)}, NULL, {cell})"
