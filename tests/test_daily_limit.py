"""Tests that the streaming daily limit job avoids redundant scans of a micro-batch."""

import pytest

from ledgersieve.streaming import batches, daily_limit
from tests.support import transactions, values, watched


@pytest.fixture
def apply_batch(cramped, tmp_path, monkeypatch):
    """Return the micro-batch handler without starting the stream."""
    monkeypatch.setattr(batches, "start", lambda stream, output, apply, every: apply)
    return daily_limit.start_daily_limit(None, str(tmp_path))


def test_large_batch_without_skew_is_scanned_twice(cramped, tmp_path, apply_batch):
    null_cases = ({"account_id": None}, {"timestamp": None}, {"amount": None})
    other_accounts = ({"account_id": f"other-{i}"} for i in range(14))
    batch_df, rows_read = watched(
        transactions(cramped, *null_cases, *null_cases, *other_accounts)
    )
    apply_batch(batch_df, 0)
    assert rows_read.value == 2 * 20
    totals = values(
        daily_limit.read_validation_results(cramped, str(tmp_path)),
        "daily_accumulated_usd",
    )
    assert totals == [240.0, 240.0, 0.0, 480.0, 240.0, 0.0, *[240.0] * 14]


def test_skewed_null_timestamps_are_sliced_but_not_in_stored_totals(
    cramped, tmp_path, capsys
):
    batch_df = transactions(cramped, *[{"timestamp": None}] * 30, {})
    _, max_group_size = daily_limit.update_daily_totals(batch_df, str(tmp_path), 0)
    daily_limit.validate_in_arrival_order(batch_df, busiest=max_group_size).explain()
    assert max_group_size == 30
    assert "__slice" in capsys.readouterr().out
    assert cramped.read.parquet(str(tmp_path / "day_totals")).count() == 1
