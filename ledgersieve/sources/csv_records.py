"""Split CSV files into numbered records, and records into cells, using Spark's CSV parser.

Spark's CSV source assumes one header for all files. To work around this, it is given a schema that
no record matches, so PERMISSIVE mode returns every record as raw text. ``from_csv`` then parses
each record using the width of its own file's header.

The CSV source reads each file in a single task, since a cell may contain line breaks. Large files
are therefore first read as lines, in parallel. If the parser finds that every line ends a record,
those lines are used as the file's records. Otherwise the file is reread without splitting.

The dialect: comma delimiters, double quotes escaped by doubling, LF or CRLF record terminators, and
backslashes as ordinary characters. A byte-order mark and empty lines are ignored. As in any CSV
reader, a cell that starts with a quote continues to the closing quote, across any number of lines.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.sql import extend, is_in, let, literal, named
from ledgersieve.sizing import get_largest_input_bytes, get_max_partition_bytes
from ledgersieve.storage import materialize

BLOCK = ["file_path", "block"]

_DIALECT = {
    "escape": '"',
    # With the default value, the parser drops NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "text",
}

# ``from_csv`` needs a fixed schema, so headers are bucketed by width, in powers of two.
_NARROWEST, _WIDEST = 1 << 4, 1 << 14
# If a line has quotes and more commas than the largest of these widths, its file is read unsplit.
_LINE_WIDTHS = (1 << 5, 1 << 8)
_PATHS_AT_ONCE = 10_000

# The parser allocates ``maxColumns`` cell slots and an input buffer for every file it opens. Both
# are kept small, and the read is retried with a higher ``maxColumns`` if a record exceeds it.
_CELL_ROOMS = (1 << 16, 1 << 21, 1 << 26)
_BUFFER_SETTING = "spark.sql.csv.parser.inputBufferSize"
_BUFFER_CHARACTERS = 1 << 15

_IS_SPLITTABLE = (
    "_metadata.file_name NOT RLIKE '[.](deflate|gz|gzip|lz4|snappy|zst|zstd)$'"
)

# ``from_csv`` treats this character as the end of its input.
_END_OF_INPUT = literal(chr(0xFFFF))


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV records, including headers, grouped by the block (file split) they were read from.

    ``texts`` holds each record's block, raw ``text`` and position (``place``). For files with data
    records, ``blocks`` holds each block's raw file header (``heading``) and the offset (``origin``)
    that converts a position to a record number. ``widths`` lists the schema widths these headers
    require, and ``most_cells`` is an upper bound on the number of cells per record.
    """

    texts: DataFrame
    blocks: DataFrame
    widths: Sequence[int]
    most_cells: int

    @classmethod
    def read(
        cls, spark: SparkSession, paths: Iterable[str], multiline: bool
    ) -> "CsvRecords":
        """Read and materialize the files, processing the paths in bounded batches."""
        reader = _read_records if multiline else _read_lines
        batches = map(list, batched(paths, _PATHS_AT_ONCE))
        batch_dfs = (
            reader(spark, batch) for batch in chain([next(batches, [])], batches)
        )
        texts_df = reduce(DataFrame.union, batch_dfs)
        blocks_df = materialize(_summarize_blocks(texts_df))
        widths, max_cells = blocks_df.selectExpr(
            "collect_set(schema_width)", "max(most_cells)"
        ).first()
        return cls(texts_df, blocks_df, sorted(widths) or [_NARROWEST], max_cells or 0)

    def headers(self) -> DataFrame:
        """Return one row per block, with its file's column names in ``header``."""
        parsed_df = self.with_cells(
            extend(self.blocks, text="heading", width="schema_width")
        )
        cell_count = "coalesce(nullif(array_position(cells, end_mark), 0) - 1, width)"
        names = (
            f"transform(slice(cells, 1, int({cell_count})), name -> coalesce(name, ''))"
        )
        return parsed_df.select(*BLOCK, "origin", "schema_width", *named(header=names))

    def with_cells(self, records: DataFrame) -> DataFrame:
        """Parse ``text`` into ``cells``, flagging records wider than ``width`` as ``malformed``.

        Empty cells are null, and the sentinel ``end_mark`` follows the last cell. Spark marks a
        record as corrupt whether it has too many cells or too few; the sentinel's position
        distinguishes the two cases.
        """
        cases = " ".join(
            f"WHEN {n} THEN {_parse_record_expr(n, self.most_cells)}"
            for n in self.widths
        )
        with_sentinel_df = extend(records, end_mark="hex(xxhash64(text))")
        unescaped = f"transform(parsed.cells, c -> replace(c, end_mark || '!', {_END_OF_INPUT}))"
        has_too_few_cells = "array_position(parsed.cells, end_mark) BETWEEN 1 AND width"
        return extend(
            extend(with_sentinel_df, parsed=f"CASE schema_width {cases} END"),
            cells=f"IF(contains(text, {_END_OF_INPUT}), {unescaped}, parsed.cells)",
            malformed=f"parsed.is_corrupt AND NOT {has_too_few_cells}",
        ).drop("parsed")


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read large files without multiline records line by line, and all other files unsplit."""
    source = _read_raw_csv(spark, paths)
    max_bytes = get_max_partition_bytes(spark)
    if get_largest_input_bytes(source) > max_bytes:
        is_large = f"_metadata.file_size > {max_bytes} AND {_IS_SPLITTABLE}"
        lines_df = _read_lines(
            spark, paths, is_large, f"{_ends_record_expr('value')} AS is_record"
        )
        multiline_files_df = (
            lines_df.where("NOT is_record").select("file_path").distinct()
        )
        multiline_files = multiline_files_df.take(_PATHS_AT_ONCE + 1)
        if len(multiline_files) <= _PATHS_AT_ONCE:
            reread_paths = [path for (path,) in multiline_files]
            whole_file_filter = (
                f"NOT ({is_large}) OR {is_in('_metadata.file_path', reread_paths)}"
            )
            records = lines_df.where(f"NOT {is_in('file_path', reread_paths)}").drop(
                "is_record"
            )
            return records.union(_read_whole_files(source, paths, whole_file_filter))
    return _read_whole_files(source, paths, "true")


def _read_raw_csv(
    spark: SparkSession,
    paths: list[str],
    columns: int = 101,
    room: int = _CELL_ROOMS[0],
) -> DataFrame:
    schema = "".join(f"c{i} string, " for i in range(columns)) + "text string"
    # An explicit lineSep disables per-file detection and normalization of quoted line endings.
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "columnPruning": False,
        "maxColumns": room,
    }
    options["inputBufferSize"] = (
        spark.conf.get(_BUFFER_SETTING, None) or _BUFFER_CHARACTERS
    )
    return spark.read.options(**_DIALECT, **options).csv(
        paths, schema, recursiveFileLookup=True
    )


def _read_whole_files(source: DataFrame, paths: list[str], files: str) -> DataFrame:
    """Read raw records from the files matching the ``files`` predicate, without splitting them.

    A record that fits the schema exactly has no raw text, so the read is retried with a wider
    schema. It is also retried with a higher ``maxColumns`` if a record exceeds that limit.
    """
    columns, (max_columns, *remaining_limits) = len(source.columns) - 1, _CELL_ROOMS
    while True:
        filtered_df = source.where(files).where("text != '' OR text IS NULL")
        try:
            # Spark disallows queries that reference only the corrupt record column.
            texts_df = _stage_with_positions(filtered_df, "c0 IS NULL AS unused").drop(
                "unused"
            )
        except Py4JJavaError as error:
            if not remaining_limits or f"column={max_columns + 1}," not in str(error):
                raise
            max_columns, *remaining_limits = remaining_limits
        else:
            if not texts_df.where("text IS NULL").count():
                return texts_df
            columns = 2 * columns + 1
        source = _read_raw_csv(source.sparkSession, paths, columns, max_columns)


def _read_lines(
    spark: SparkSession, paths: list[str], files: str = "true", *more: str
) -> DataFrame:
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).where(
        files
    )
    text = r"regexp_replace(make_valid_utf8(value), '\\r\\z', '')"
    return _stage_with_positions(extend(lines_df, text=text).where("text != ''"), *more)


def _ends_record_expr(line: str) -> str:
    """Return a SQL predicate that is true if ``line`` is known to end outside quotes.

    In that case, a sentinel appended to the line is parsed as a separate cell.
    """
    sentinel = f"hex(xxhash64({line}))"
    with_sentinel = (
        f"concat(',', replace({line}, {_END_OF_INPUT}, '?'), ',', {sentinel})"
    )

    def build_when_clause(width: int) -> str:
        names = [f"c{i}" for i in range(width + 2)]
        has_sentinel = f"array_contains({_cells(names)}, {sentinel}) IS TRUE"
        ends_record = let(
            "record", _from_csv_expr(with_sentinel, names, 2 * width), has_sentinel
        )
        return f"WHEN {_max_cells_expr(line)} <= {width} THEN {ends_record}"

    cases = " ".join(map(build_when_clause, _LINE_WIDTHS))
    return f"""CASE WHEN NOT contains({line}, '"') THEN true {cases} ELSE false END"""


def _stage_with_positions(rows: DataFrame, *more: str) -> DataFrame:
    """Add blocks and positions, then materialize them, since they vary with the cluster size."""
    block_cols = ("_metadata.file_path", "_metadata.file_block_start AS block")
    return materialize(
        rows.selectExpr(
            *block_cols, "monotonically_increasing_id() AS place", "text", *more
        )
    )


def _summarize_blocks(texts_df: DataFrame) -> DataFrame:
    file_window = "OVER (PARTITION BY file_path ORDER BY block)"
    cell_limit = _CELL_ROOMS[0]
    block_stats_df = texts_df.groupBy(*BLOCK).agg(
        *named(last="max(place)", size="count(*)", opening="min_by(text, place)"),
        *named(
            most_cells=f"max(IF(octet_length(text) < {cell_limit}, {cell_limit}, {_max_cells_expr('text')}))"
        ),
    )
    window_cols = named(
        origin=f"last + 1 - sum(size) {file_window}",
        heading=f"first(opening) {file_window}",
        records="sum(size) OVER (PARTITION BY file_path) - 1",
    )
    width = f"greatest(pow(2, ceil(log2({_max_cells_expr('heading')}))), {_NARROWEST})"
    non_empty_df = block_stats_df.select(*BLOCK, "most_cells", *window_cols).where(
        "records > 0"
    )
    return extend(non_empty_df, schema_width=f"int(least({width}, {_WIDEST}))")


def _max_cells_expr(text: str) -> str:
    return f"octet_length({text}) - octet_length(replace({text}, ',')) + 1"


def _parse_record_expr(schema_width: int, most_cells: int) -> str:
    """Return a SQL expression that parses a record into its cells and an ``is_corrupt`` flag.

    The record is padded so that it fits the schema exactly if it is as wide as its header. An empty
    cell is prepended so the parser does not treat the first character as a byte-order mark.
    """
    escaped = f"replace(text, {_END_OF_INPUT}, end_mark || '!')"
    padded = (
        f"concat(',', {escaped}, ',', end_mark, repeat(',', {schema_width} - width))"
    )
    names = [f"c{i}" for i in range(schema_width + 1)]
    result = (
        f"named_struct('cells', {_cells(names)}, 'is_corrupt', record.text IS NOT NULL)"
    )
    return let(
        "record",
        _from_csv_expr(padded, ["before", *names], most_cells + len(names) + 2),
        result,
    )


def _cells(names: Sequence[str]) -> str:
    return f"array({', '.join(f'record.{name}' for name in names)})"


def _from_csv_expr(text: str, names: Sequence[str], room: int) -> str:
    schema = ", ".join(f"{name} string" for name in (*names, "text"))
    options = ", ".join(
        map(literal, chain(*_DIALECT.items(), ("maxColumns", str(room))))
    )
    return f"from_csv({text}, '{schema}', map({options}))"
