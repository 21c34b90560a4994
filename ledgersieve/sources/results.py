"""Read and write validation results as Parquet, CSV for downstream tools, and JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions import clock
from ledgersieve.functions.sql import extend, named, quoted
from ledgersieve.operators.normalize import normalize
from ledgersieve.schema import (
    FIELD_TYPES,
    RENAMED_INPUT_PREFIX,
    VERDICT_COLUMNS,
    VIOLATIONS_TYPE,
)
from ledgersieve.storage import replace_output, require_complete, save_table

RESULTS_VIEW = "validation_results"

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable on read and their size is capped.
_CSV_ROWS_PER_FILE = 500_000

# Rows are validated in bulk by generated code, so the per-row processing time is null.
_TIMING_EXPRS = {
    "processing_ms": "double(NULL)",
    "evaluated_at": clock.format_iso_timestamp("current_timestamp()"),
}

# Results retain every input column, which may exceed the CSV parser's default limit.
_MAX_COLUMNS = 1 << 18


def serialize_results(results: DataFrame) -> DataFrame:
    """Select the input columns, then the seven result columns, with violations as a JSON string."""
    input_cols = [
        name for name in results.columns if name not in (*VERDICT_COLUMNS, "violations")
    ]
    json_expr = "to_json(violations, map('ignoreNullFields', 'false'))"
    output_exprs = {
        "validation_status": "validation_status",
        "violated_rules": "violated_rules",
        "violation_count": "violation_count",
        "violations_json": f"IF(violation_count = 0, '[]', {json_expr})",
        "rules_evaluated": "rules_evaluated",
        **_TIMING_EXPRS,
    }
    input_exprs = {
        name.removeprefix(RENAMED_INPUT_PREFIX): quoted(name)
        for name in input_cols
        if name not in output_exprs
    }
    return results.select(*named(**input_exprs, **output_exprs))


def write_results_table(results: DataFrame, path: str) -> DataFrame:
    """Write results as Parquet, which preserves all values, and return the written table."""
    return save_table(serialize_results(results), path)


def read_results_table(spark: SparkSession, path: str) -> DataFrame:
    """Read results written by ``write_results_table``; raise if the write is incomplete."""
    require_complete(spark, path)
    return spark.read.parquet(path)


def write_results_csv(results: DataFrame, path: str) -> DataFrame:
    """Write results to a directory of UTF-8 CSV files, and return them as read back.

    Nulls and empty strings both become empty cells, and complex types become JSON. All other
    values are unchanged.
    """
    spark = results.sparkSession
    serialized_df = serialize_results(results)
    json_exprs = {
        name: f"to_json({quoted(name)})"
        for name, dtype in serialized_df.dtypes
        if "<" in dtype
    }
    writer = extend(serialized_df, **json_exprs).write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        timeZone="UTC",
        timestampFormat=clock.ISO_PATTERN,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    )
    replace_output(spark, path, writer.csv)
    return read_results_csv(spark, path, serialized_df.columns)


def read_results_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None
) -> DataFrame:
    """Read a results CSV as strings, except for the two counts; raise if the write is incomplete.

    Passing ``columns`` avoids an initial read of the header.
    """
    require_complete(spark, path)
    schema = (
        ", ".join(f"{quoted(name)} string" for name in columns) if columns else None
    )
    # With the default charToEscapeQuoteEscaping, the reader drops NUL characters next to a quote.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"'
    )
    raw_df = reader.csv(path, schema=schema, maxColumns=_MAX_COLUMNS)
    count_cols = ("violation_count", "rules_evaluated")
    return extend(raw_df, **{name: f"try_cast({name} AS int)" for name in count_cols})


def parse_results(serialized_df: DataFrame) -> DataFrame:
    """Parse saved results for reports: typed numbers, times and labels, and a ``violations`` array.

    String fields are not normalized, since reports group by the stored values.
    """
    non_string_fields = [
        field for field, spark_type in FIELD_TYPES.items() if spark_type != "string"
    ]
    missing_cols = {
        field: "string(NULL)"
        for field in FIELD_TYPES
        if field not in serialized_df.columns
    }
    violations_expr = f"from_json(violations_json, '{VIOLATIONS_TYPE}')"
    return extend(
        normalize(extend(serialized_df, **missing_cols), non_string_fields),
        violated_rules="coalesce(violated_rules, '')",
        violations=f"IF(violations_json = '[]', CAST(array() AS {VIOLATIONS_TYPE}), {violations_expr})",
    )


def register_results_view(serialized_df: DataFrame) -> DataFrame:
    """Make saved results available to SQL as ``validation_results``, typed, and return them."""
    results = parse_results(serialized_df)
    results.createOrReplaceTempView(RESULTS_VIEW)
    return results


def to_result_documents(responses: DataFrame) -> DataFrame:
    """Select any request identifier columns, followed by the result document fields."""
    document_exprs = {
        "transaction_id": "transaction_id",
        "status": "status",
        "evaluated_at": _TIMING_EXPRS["evaluated_at"],
        "violations": "violations",
        "rules_evaluated": "rules_evaluated",
        "processing_ms": _TIMING_EXPRS["processing_ms"],
    }
    id_exprs = {
        name: quoted(name) for name in responses.columns if name not in document_exprs
    }
    return responses.select(*named(**id_exprs, **document_exprs))


def write_documents(responses: DataFrame, path: str) -> DataFrame:
    """Write result documents as JSON Lines, and return them as read back."""
    spark = responses.sparkSession
    documents_df = to_result_documents(responses)
    options = {"timeZone": "UTC", "timestampFormat": clock.ISO_PATTERN}
    replace_output(
        spark, path, documents_df.write.options(**options, ignoreNullFields=False).json
    )
    return spark.read.options(**options).schema(documents_df.schema).json(path)
