"""Helpers for building small test DataFrames and comparing results."""

import json
import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from ledgersieve.schema import FIELD_TYPES
from ledgersieve.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# A synthetic transaction that passes every rule.
VALID_TRANSACTION = {
    "transaction_id": "t-1",
    "account_id": "a-1",
    "amount": 240.0,
    "currency": "USD",
    "transaction_type": "PAYMENT",
    "timestamp": utc("2025-03-04T16:20:00"),
    "country_code": "ES",
    "merchant_category": "books",
    "account_age_days": 720,
    "daily_tx_count": 2,
    "is_flagged": False,
    "balance_before": 3_000.0,
}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a flat DDL schema such as ``id bigint``."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def transactions(spark, *overrides: dict) -> DataFrame:
    """Build one typed row per dict of ``VALID_TRANSACTION`` overrides, numbered from 0."""
    defaults = VALID_TRANSACTION | {"load_date": VALID_TRANSACTION["timestamp"].date()}
    rows = [
        {"ingest_seq": i} | defaults | override for i, override in enumerate(overrides)
    ]
    return create_df(spark, SCHEMAS["bank_transactions"], rows)


def text_transactions(spark, *overrides: dict) -> DataFrame:
    """Like ``transactions``, but with every transaction field as a string."""
    defaults = {field: str(VALID_TRANSACTION[field]) for field in FIELD_TYPES}
    rows = [
        {"ingest_seq": i} | defaults | override for i, override in enumerate(overrides)
    ]
    return create_df(spark, SCHEMAS["raw_transactions"], rows)


def watched(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator counting the rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def values(df: DataFrame, *columns: str, by: str = "ingest_seq") -> list:
    """Collect ``columns`` ordered by ``by``, as scalars for one column and tuples otherwise."""
    rows = collect_rows(df.orderBy(by).select(*columns))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist() for column in table.columns]
    if "violations_json" in table.column_names:
        json_index = table.column_names.index("violations_json")
        columns[json_index] = [json.loads(text) for text in columns[json_index]]
    return [tuple(map(_to_utc, row)) for row in zip(*columns)]


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(actual, expected: pa.Table, *, ordered: bool = False) -> None:
    """Assert that column names, Arrow type IDs and rows match, within floating-point tolerance."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names
    assert [field.type.id for field in table.schema] == [
        f.type.id for f in expected.schema
    ]
    assert_same_rows(collect_rows(table), collect_rows(expected), ordered=ordered)


def assert_same_rows(actual: list, expected: list, *, ordered: bool = False) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not _close(actual_row, expected_row):
            raise AssertionError(f"got    {actual_row}\nwanted {expected_row}")
    assert len(actual) == len(expected)


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    return got == wanted
