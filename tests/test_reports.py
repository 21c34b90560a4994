"""Tests for report boundary conditions and published output."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ledgersieve import Period, validate
from ledgersieve.jobs import batch, publish
from ledgersieve.operators import amounts, monitoring, reports
from ledgersieve.operators.period import filter_trailing_period
from ledgersieve.sources.results import serialize_results
from tests.support import (
    VALID_TRANSACTION,
    create_df,
    collect_rows,
    transactions,
    values,
)

NOW = VALID_TRANSACTION["timestamp"]


def test_period_has_inclusive_bounds_and_supports_fixed_end_time(spark):
    ages = [
        timedelta(0),
        timedelta(days=1),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
    ]
    df = transactions(
        spark, *({"timestamp": NOW - age} for age in ages), {"timestamp": None}
    )
    actual = values(filter_trailing_period(df), "ingest_seq", "in_last_24h")
    assert actual == [(0, True), (1, True), (2, False)]
    fixed_period = Period.up_to(NOW - timedelta(days=1), timedelta(days=6))
    assert values(filter_trailing_period(df, fixed_period), "ingest_seq") == [1, 2]


def test_review_burst_alert_requires_more_than_three_reviews(spark):
    reviews = [
        {"account_id": account_id, "country_code": "CU"} for account_id in "aaabbbb"
    ]
    alerts_df = reports.review_burst_alert(validate(transactions(spark, *reviews)))
    assert collect_rows(alerts_df) == [("b", 4, NOW, NOW, 960.0)]


def test_rejection_rate_increase_of_exactly_five_points_does_not_alert(spark):
    def make_daily_rows(day_offset, rejected_count):
        statuses = ["REJECTED"] * rejected_count + ["APPROVED"] * (100 - rejected_count)
        return [(NOW + timedelta(days=day_offset), status) for status in statuses]

    rows = [
        *make_daily_rows(0, 15),
        *make_daily_rows(7, 20),
        *make_daily_rows(14, 26),
        *make_daily_rows(22, 99),
    ]
    results_df = create_df(spark, "timestamp timestamp, validation_status string", rows)
    daily_rates_df = monitoring.monitor_daily_rejection_rate(results_df)
    expected = [(None, False), (0.15, False), (0.2, True), (None, False)]
    assert values(daily_rates_df, "baseline_rate", "alert", by="tx_date") == expected


@pytest.mark.parametrize(
    "sample", [[7.0, 7.0], [-1.7e308, 0.0, 1.7e308], [1e300, 1e300], [0.0, 5e-324]]
)
def test_histogram_covers_all_amounts_for_extreme_ranges(spark, sample):
    histogram_df = amounts.compute_amount_histogram(
        transactions(spark, *({"amount": a} for a in sample))
    )
    bins = values(histogram_df, "bin", "lower_edge", "upper_edge", "n", by="bin")
    assert [bin_number for bin_number, *_ in bins] == list(range(1, 61))
    assert sum(n for *_, n in bins) == len(sample)
    assert bins[0][1] <= min(sample) and bins[-1][2] >= max(sample)


def test_published_reports_are_complete_ordered_and_overwritten_on_rerun(
    spark, tmp_path
):
    df = transactions(
        spark,
        {"transaction_type": "TRANSFER", "merchant_category": "Books", "amount": 9e3},
        {"merchant_category": ""},
        {"merchant_category": 'toys, "r.c."'},
        {"transaction_type": None},
    )
    run = batch.validate_table(df, str(tmp_path / "results"))
    assert (run.total, run.statuses["REJECTED"], run.violations["RG-006"]) == (4, 2, 1)
    for _ in range(2):
        publish.publish_reports(run.results, str(tmp_path / "reports"))

    pivot_table = pq.read_table(tmp_path / "reports" / "rejection_rate_pivot")
    assert pivot_table.column_names[1:] == [
        "(empty)",
        "Books",
        "books (2)",
        'toys, "r.c."',
    ]
    assert collect_rows(pivot_table) == [
        ("PAYMENT", 0.0, None, None, 0.0),
        ("TRANSFER", None, 100.0, None, None),
        (None, None, None, 100.0, None),
    ]
    alerts_table = pq.read_table(tmp_path / "reports" / "review_burst_alert")
    assert (alerts_table.num_rows, alerts_table.num_columns) == (0, 5)


def test_pivot_exceeding_pivot_max_values_is_written_as_one_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    for categories in (["z"], [f"c{i:03d}" for i in range(300)]):
        overrides = ({"merchant_category": name, "amount": 1.0} for name in categories)
        df = transactions(session, *overrides)
        publish.publish_reports(serialize_results(validate(df)), str(tmp_path))
    pivot_df = session.read.parquet(str(tmp_path / "rejection_rate_pivot"))
    assert pivot_df.columns == ["transaction_type", *categories]
    assert collect_rows(pivot_df) == [("PAYMENT", *[0.0] * 300)]
