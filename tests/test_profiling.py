"""Tests that exact column profiling keeps aggregation state small and distinct counts correct."""

import re

from ledgersieve.operators.profiling import profile_columns
from tests.support import create_df, collect_rows, transactions, utc


def test_distinct_value_aggregation_uses_four_keys_and_one_counter(spark, capsys):
    profile_columns(transactions(spark, {})).explain("formatted")
    plan = capsys.readouterr().out
    aggregate_sizes = re.findall(r"Keys \[(\d+)\]: .*\nFunctions(?: \[(\d+)\])?:", plan)
    assert set(aggregate_sizes) == {("4", "1")}
    assert plan.count(") LocalTableScan\n") == 1


def test_null_and_distinct_counts_handle_edge_cases_and_duplicates(spark):
    schema = "a string, b string, x double, n bigint, at timestamp, flag boolean"
    # Both timestamps have the same local time in the session time zone because DST ends.
    early = utc("2025-11-02T04:00")
    late = utc("2025-11-02T05:00")
    rows = [
        ("k", None, 0.0, 1, early, True),
        ("k", None, -0.0, 1, late, True),
        ("K", None, float("nan"), 0, late, False),
        ("", "k", float("inf"), None, None, None),
        (None, None, None, None, None, None),
    ]
    df = create_df(spark, schema, rows)
    actual = collect_rows(
        profile_columns(df, df.columns).select("n_null", "n_distinct")
    )
    assert actual == [(1, 3), (4, 1), (2, 2), (2, 2), (2, 2), (2, 2)]
    empty_profile_df = profile_columns(df.limit(0), df.columns).drop(
        "column_name", "dtype"
    )
    assert collect_rows(empty_profile_df) == [(0, None, 0)] * 6
