"""Incremental updates scale with their input, lose no data, and write tables reports can read."""

from datetime import timedelta

import pytest

from ledgersieve import Policy, validate
from ledgersieve.functions.sql import extend
from ledgersieve.jobs import publish, upkeep
from ledgersieve.session import RECOMMENDED_SETTINGS, clone_session
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.results import serialize_results, parse_results
from ledgersieve.streaming import accounts, alerts, batches, daily_limit, drop_folder
from tests.support import (
    VALID_TRANSACTION,
    assert_same_rows,
    collect_rows,
    transactions,
    values,
    watched,
)

NEXT_DAY = VALID_TRANSACTION["timestamp"].date() + timedelta(days=1)


@pytest.mark.parametrize(
    ("start", "log", "rows"),
    [
        (accounts.start_risk_profiles, "profiles", 1),
        (daily_limit.start_daily_limit, "day_totals", 1),
        (daily_limit.start_day_totals, "day_totals", 1),
        (alerts.start_review_alerts, "alerts", 24),
    ],
)
def test_single_row_batch_writes_only_changed_keys(spark, tmp_path, start, log, rows):
    input_df = transactions(
        spark, *({"account_id": f"a-{i % 100}"} for i in range(500))
    )
    results_df = extend(input_df, validation_status="'REVIEW'")
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    for batch_df in (results_df, results_df.limit(1)):
        batch_df.write.mode("append").parquet(input_dir)
        reader = batches.create_file_stream_reader(
            clone_session(spark, RECOMMENDED_SETTINGS), results_df.schema
        )
        start(reader.parquet(input_dir), output_dir).awaitTermination()
    batch_counts_df = spark.read.parquet(f"{output_dir}/{log}").groupBy("batch").count()
    assert sorted(collect_rows(batch_counts_df)) == [(0, 100 * rows), (1, rows)]


def test_update_preserves_results_of_unaffected_accounts_at_any_size(
    any_session, tmp_path
):
    late_rows = (
        {"account_id": account, "load_date": NEXT_DAY}
        for account in ("a-0", "a-1", None)
    )
    history_df = transactions(
        any_session, *({"account_id": f"a-{i % 9}"} for i in range(180)), *late_rows
    )
    first_df, second_df = upkeep.split_into_runs(history_df, 2)
    is_unaffected = "account_id NOT IN ('a-0', 'a-1')"
    expected = collect_rows(
        upkeep.apply_deliveries(first_df, str(tmp_path)).read().where(is_unaffected)
    )
    stored_df = upkeep.apply_deliveries(
        second_df, str(tmp_path), Policy(daily_limit_usd=1)
    ).read()
    assert_same_rows(collect_rows(stored_df.where(is_unaffected)), expected)
    assert stored_df.where("validation_status = 'REJECTED'").count() == 43


def test_publish_edition_reads_only_last_week_and_changed_partitions(
    spark, tmp_path, monkeypatch
):
    def make_row(days_ago, **overrides):
        return {
            "timestamp": VALID_TRANSACTION["timestamp"] - timedelta(days=days_ago),
            **overrides,
        }

    late_row = make_row(30, load_date=NEXT_DAY, amount=0.0)
    history_df = transactions(spark, *map(make_row, (0, 20, 30, 40)), late_row)
    first_df, second_df = upkeep.split_into_runs(history_df, 2)
    publish.publish_edition(first_df, str(tmp_path))
    days_read, original_read = set(), DailyTable.read

    def spy_read(table, days=None):
        if "deliveries" in table.notes:
            days_read.update(table.days if days is None else days)
        return original_read(table, days)

    monkeypatch.setattr(DailyTable, "read", spy_read)
    publish.publish_edition(second_df, str(tmp_path))
    assert days_read == {"2025-02-02", "2025-03-04"}
    rates_df = publish.read_editions(spark, str(tmp_path)).where(
        "report = 'rejection_rate_long'"
    )
    assert values(rates_df, "n", "figure", by="edition") == [(4, 0.0), (5, 20.0)]


def test_publish_edition_derives_periods_from_latest_partitions_only(
    spark, tmp_path, monkeypatch
):
    rows = (
        {"timestamp": VALID_TRANSACTION["timestamp"] - timedelta(days=n)}
        for n in (0, 1, 2, 5, 20)
    )
    period_input_counts, alert_input_counts = [], []
    original_latest = publish.Period.up_to_latest
    original_alert = publish.reports.review_burst_alert

    def spy_latest(df):
        period_input_counts.append(df.count())
        return original_latest(df)

    def spy_alert(df, period):
        alert_input_counts.append(df.count())
        return original_alert(df, period)

    monkeypatch.setattr(publish.Period, "up_to_latest", spy_latest)
    monkeypatch.setattr(publish.reports, "review_burst_alert", spy_alert)
    publish.publish_edition(transactions(spark, *rows), str(tmp_path))
    assert (period_input_counts, alert_input_counts) == ([1], [2])


def test_update_avoids_redundant_scans_of_new_and_stored_rows(
    cramped, tmp_path, monkeypatch
):
    history_df = transactions(cramped, *[{}] * 40, *[{"load_date": NEXT_DAY}] * 20)
    first_df, second_df = upkeep.split_into_runs(history_df, 2)
    upkeep.apply_deliveries(first_df, str(tmp_path))
    stored_df, stored_rows_read = watched(DailyTable(cramped, str(tmp_path)).read())
    new_df, new_rows_read = watched(
        cramped.createDataFrame(second_df.toArrow(), second_df.schema)
    )
    monkeypatch.setattr(DailyTable, "read", lambda table, days: stored_df)
    upkeep.apply_deliveries(new_df, str(tmp_path))
    # One scan for fingerprints, one for affected days, and three to validate a skewed account.
    assert new_rows_read.value == 5 * 20
    # One scan for the rows to revalidate, and one for the unchanged rows.
    assert stored_rows_read.value == 2 * 40


def test_incremental_editions_match_full_recompute_on_edge_cases(spark, tmp_path):
    def make_rows(count, load_day_offset, hours_ago, **overrides):
        ts = (
            None
            if hours_ago is None
            else VALID_TRANSACTION["timestamp"] - timedelta(hours=hours_ago)
        )
        load_date = NEXT_DAY + timedelta(days=load_day_offset)
        return [
            {"timestamp": ts, "load_date": load_date, "amount": 30_000.0, **overrides}
        ] * count

    review_overrides = {"country_code": "KP", "amount": 5.0, "account_id": "a-2"}
    history_df = transactions(
        spark,
        *make_rows(2, 0, None),
        *make_rows(1, 1, 0, account_id=None, transaction_type="DEPOSIT"),
        *make_rows(4, 1, 24, **review_overrides),
        *make_rows(1, 1, 25, **review_overrides),
        *make_rows(2, 2, 1, account_id=None, transaction_type="DEPOSIT"),
        *make_rows(1, 2, None, account_id=None, amount=None),
        *make_rows(1, 2, 7 * 24),
    )
    for run_index, run_df in enumerate(upkeep.split_into_runs(history_df, 3)):
        publish.publish_edition(run_df, str(tmp_path / "stored"))
        edition_date = f"DATE '{NEXT_DAY + timedelta(days=run_index)}'"
        cumulative_df = serialize_results(
            validate(history_df.where(f"load_date <= {edition_date}"))
        )
        expected_df = publish.build_report_digest(
            publish.publish_reports(cumulative_df, str(tmp_path / "whole"))
        )
        actual_df = publish.read_editions(spark, str(tmp_path / "stored"))
        actual_df = actual_df.where(f"edition = {edition_date}").drop("edition")
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    alerts_df = actual_df.where("report = 'review_burst_alert'")
    assert values(alerts_df, "subject", "n", by="n") == [("a-2", 4)]


def test_late_row_revalidates_only_affected_account_day(spark, tmp_path, monkeypatch):
    late_row = {
        "timestamp": VALID_TRANSACTION["timestamp"] - timedelta(hours=1),
        "load_date": NEXT_DAY,
    }
    other_rows = ({"account_id": f"other-{i}"} for i in range(50))
    history_df = transactions(
        spark, {"amount": 30_000.0}, late_row | {"amount": 25_000.0}, *other_rows
    )
    first_df, second_df = upkeep.split_into_runs(history_df, 2)
    upkeep.apply_deliveries(first_df, str(tmp_path / "results"))

    validated_seqs = []
    original_validate = upkeep.validate_as_of

    def spy_validate(df, *args, **kwargs):
        validated_seqs.extend(values(df, "ingest_seq"))
        return original_validate(df, *args, **kwargs)

    monkeypatch.setattr(upkeep, "validate_as_of", spy_validate)
    stored_df = upkeep.apply_deliveries(second_df, str(tmp_path / "results")).read()
    assert validated_seqs == [0, 1]
    (violation,), *other_violations = values(parse_results(stored_df), "violations")
    assert violation["message"] == "Daily limit exceeded: $55,000 of $50,000 allowed"
    assert other_violations == [[]] * 51
    reports = publish.publish_reports(stored_df, str(tmp_path / "reports"))
    assert collect_rows(reports["top_rejected_accounts"]) == [
        ("a-1", 1, 30_000.0, 30_000.0)
    ]


def test_upsert_writes_only_resent_row_and_rejects_modified_delivery(spark, tmp_path):
    resent_row = {"transaction_id": "t-3", "load_date": NEXT_DAY, "amount": 7.0}
    input_df = transactions(
        spark, *({"transaction_id": f"t-{i}"} for i in range(50)), resent_row
    )
    results_df = validate(input_df, reasons=False)
    for run_df in upkeep.split_into_runs(results_df.where("ingest_seq > 0"), 2):
        upkeep.upsert_latest(run_df, str(tmp_path))
    assert (
        DailyTable(spark, str(tmp_path / "latest")).read([str(NEXT_DAY)]).count() == 1
    )
    with pytest.raises(ValueError, match="2025-03-04 were applied with other rows"):
        upkeep.upsert_latest(results_df, str(tmp_path))


def test_drop_folder_logs_empty_files_and_keeps_extra_columns_and_lowest_delivery(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "empty.csv").touch()
    drop_folder.start_watching(spark, str(input_dir), output_dir).awaitTermination()
    assert collect_rows(drop_folder.read_file_log(spark, output_dir)) == [
        ("empty.csv", 0, 0, 0, 0, 0)
    ]

    (input_dir / "10__day.csv").write_text("amount,memo\n1,second\n")
    (input_dir / "9__day.csv").write_text("memo,amount,Memo\nfirst,1,too\n")
    drop_folder.start_watching(spark, str(input_dir), output_dir).awaitTermination()
    extras = values(
        drop_folder.read_file_results(spark, output_dir), "extras", by="record_no"
    )
    assert extras == [
        [{"name": "Memo", "value": "too"}, {"name": "memo", "value": "first"}]
    ]


def test_list_batch_files_excludes_other_batches_after_log_compaction(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}
    )
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    file_counts = []
    input_dir.mkdir()
    for i in range(5):
        (input_dir / f"{i}.txt").write_text("x" * (i % 2))

    def record_file_count(batch_df, batch_id):
        file_counts.append(
            batches.list_batch_files(session, output_dir, batch_id).count()
        )

    reader = batches.create_file_stream_reader(session, "value string").option(
        "maxFilesPerTrigger", 2
    )
    batches.start(
        reader.text(str(input_dir)), output_dir, record_file_count
    ).awaitTermination()
    assert file_counts == [2, 2, 1]
