"""Test that skew-handling operators return exact results and split hot keys across tasks."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from ledgersieve import validate
from ledgersieve.operators import accepted_only
from ledgersieve.operators.accepted_only import validate_accepted_only
from ledgersieve.operators.order_statistics import compute_exact_percentiles
from ledgersieve.operators.recent_counts import with_recent_count
from ledgersieve.operators.skew import SLICE, HotKeySlices, with_running_sums, skew_join
from ledgersieve.sizing import SLICE_ROWS_SETTING, try_broadcast
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    transactions,
    utc,
    values,
)


@pytest.fixture
def skewed():
    """Return (id, key, at, x) rows with two hot keys, one of them null, and many ties in ``at``."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None] * 20 + [f"k{i}" for i in range(40)]
    times = [None, 1, 1, 1, 2, 3]
    return [
        (i, rng.choice(keys), rng.choice(times), rng.randrange(-9, 99))
        for i in range(900)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_python_reference(any_session, skewed, keys):
    running_totals, expected = Counter(), {}
    for i, key, _, x in sorted(skewed, key=lambda row: (row[2] or 0, row[0])):
        group = key if keys else "all"
        running_totals[group] += x
        expected[i] = running_totals[group]
    df = create_df(any_session, "id bigint, key string, at bigint, x bigint", skewed)
    sums_df = with_running_sums(df, keys, ["at", "id"], total="x")
    assert sums_df.columns == [*df.columns, "total"]
    assert dict(values(sums_df, "id", "total", by="id")) == expected


def test_hot_key_is_split_into_bounded_slices(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2000")
    key_expr = "IF(id % 3 = 0, -1, id % 1000) AS key"
    df = session.range(150_000).selectExpr("id", key_expr, "0 AS at")
    sliced_df = HotKeySlices(df, ["key"], ["at", "id"]).assign(df)
    slice_sizes = collect_rows(sliced_df.groupBy("key", SLICE).count())
    assert max(size for _, _, size in slice_sizes) < 2 * 2000
    assert {key for key, slice_id, _ in slice_sizes if slice_id} == {-1}


def test_running_sums_plan_and_run_at_max_slice_count(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2")
    sums_df = with_running_sums(session.range(131_072), [], ["id"], total="id")
    assert sums_df.where("total != id * (id + 1) / 2").count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_neither_adds_nor_drops_rows(cramped, skewed, how):
    names = {"hot": "h", None: "none", "k1": "one", "absent": "unused"}
    df = create_df(cramped, "id bigint, key string, at bigint, x bigint", skewed)
    lookup_df = create_df(cramped, "key string, name string", names.items())
    joined_df = skew_join(df, lookup_df, ["key"], ["id"], how)
    expected = [
        (*row, names.get(row[1])) for row in skewed if how == "left" or row[1] in names
    ]
    assert_same_rows(collect_rows(joined_df), expected)


def test_broadcasts_only_tables_within_size_limit(cramped):
    assert try_broadcast(cramped.range(10_000).where("id < 2")) is None
    assert collect_rows(try_broadcast(cramped.range(10_000).where("id < 1"))) == [(0,)]


def test_highly_compressed_table_is_sized_by_row_count(spark, tmp_path):
    spark.range(0, 3_000_000, 1, 1).selectExpr(
        "'one' AS key", "id DIV 1000 AS at"
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert sum(file.stat().st_size for file in (tmp_path / "rows").iterdir()) < 100_000
    assert HotKeySlices(df, ["key"], ["at"]).any_hot
    assert try_broadcast(df) is None


def test_percentiles_match_numpy(any_session):
    rng = random.Random(4)
    groups = {
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randrange(-9, 200) for _ in range(301)
        ],
        "narrow": [1000 + rng.random() / 1000 for _ in range(400)],
        "tied": [5.0] * 200 + [0.0, -0.0, 6.0],
        None: [42.0],
    }
    rows = [(key, value) for key, samples in groups.items() for value in samples]
    df = create_df(any_session, "key string, value double", rows)
    actual_df = compute_exact_percentiles(
        df, ["key"], low=0, third=33, half=50, high=100
    )
    expected = [
        (key, len(samples), *np.percentile(samples, [0, 33, 50, 100]).tolist())
        for key, samples in groups.items()
    ]
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("same_instant", [True, False])
def test_recent_counts_match_brute_force_reference(cramped, same_instant):
    rng = random.Random(6)
    events = [(rng.choice("aaab"), rng.randrange(0, 80, 4)) for _ in range(200)]
    start = utc("2025-03-01")
    overrides = [
        {"account_id": account, "timestamp": start + timedelta(hours=h)}
        for account, h in events
    ]
    df = transactions(cramped, *overrides, {"account_id": None}, {"timestamp": None})
    lookback = timedelta(days=1)
    counts_df = with_recent_count(
        df, "n", lookback, ["ingest_seq"], same_instant=same_instant
    )
    min_gap_hours = 0 if same_instant else 1
    expected = [
        sum(a == b and min_gap_hours <= h - g <= 24 for b, g in events)
        for a, h in events
    ]
    assert values(counts_df, "n") == [*expected, None, None]


def test_only_accepted_amounts_count_toward_daily_limit_for_hot_key(any_session):
    rng = random.Random(7)
    amounts_cents = [rng.randrange(1, 10 ** rng.randrange(1, 8)) for _ in range(400)]
    spent, expected = 0, []
    for amount in amounts_cents:
        within_limit = spent + amount <= 5_000_000
        expected.append((spent / 100, "APPROVED" if within_limit else "REJECTED"))
        spent += amount * within_limit
    df = transactions(
        any_session, *({"amount": amount / 100} for amount in amounts_cents)
    )
    assert (
        values(validate_accepted_only(df), "spent_before", "validation_status")
        == expected
    )


def test_python_processes_only_rows_from_first_daily_limit_breach_onward(
    spark, monkeypatch
):
    processed_seqs = []
    original_walk = accepted_only._walk

    def spy(rows, *args, **kwargs):
        processed_seqs.extend(values(rows, "ingest_seq"))
        return original_walk(rows, *args, **kwargs)

    monkeypatch.setattr(accepted_only, "_walk", spy)
    overrides = ({"amount": amount} for amount in (30_000.0, 10_000.0, 15_000.0, 5.0))
    df = transactions(spark, *overrides, *[{"account_id": "modest"}] * 20)
    assert values(validate_accepted_only(df), "spent_before")[:4] == [
        0,
        30_000,
        40_000,
        40_000,
    ]
    assert processed_seqs == [2, 3]


def test_duplicate_rows_without_ingest_columns_are_sliced(cramped, monkeypatch):
    slice_sizes = []
    original_carry_in = HotKeySlices.carry_in

    def spy(slices, rows, slice_sums):
        slice_sizes.extend(size for _, size in rows.groupBy(SLICE).count().collect())
        return original_carry_in(slices, rows, slice_sums)

    monkeypatch.setattr(HotKeySlices, "carry_in", spy)
    duplicates_df = transactions(cramped, *[{}] * 300).drop("ingest_seq", "load_date")
    totals = values(validate(duplicates_df, total_as="total"), "total", by="total")
    assert totals == [240.0 * n for n in range(1, 301)]
    assert max(slice_sizes) <= 12
