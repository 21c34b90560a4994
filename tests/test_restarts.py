"""Test that jobs produce correct output when restarted after failures at critical points.

Each rename that publishes rows fails twice: first just before it takes effect, and then just after.
Each change log append fails once, just after the write. Spark then replays a batch that is already
committed to some of the job's sinks. Finally, each stream's last checkpoint commit is deleted.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgersieve.fraud.model import Scorecard
from ledgersieve.jobs import publish, upkeep
from ledgersieve.plans import inputs, live_sql
from ledgersieve.schema import VERDICT_COLUMNS
from ledgersieve.sources.archive import unpack_deliveries, restore_file_names
from ledgersieve.sources.policies import get_latest_version, load_policy_versions
from ledgersieve.sources.tables import read_table
from ledgersieve.storage import Location
from ledgersieve.streaming import (
    accounts,
    alerts,
    change_log,
    daily_limit,
    drop_folder,
    online_service,
    requests,
    review_cases,
)
from ledgersieve.streaming.batches import replay, replay_streams
from tests import awkward
from tests.by_hand import ExpectedResults
from tests.support import (
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    collect_rows,
    transactions,
    utc,
    values,
)
from tests.test_queries import check_result

STOP_MESSAGE = "stopped for the test"

RESPONSE_COLUMNS = (
    "request_id",
    "transaction_id",
    "status",
    "violations",
    "rules_evaluated",
    "received_at",
)
ONLINE_SERVICE_COLUMNS = (
    "request_id",
    "account_id",
    "day_total",
    *RESPONSE_COLUMNS[2:5],
    "review_tx_24h",
    "alert",
)

# Job name -> (input loader, arrival order column, start function, output reader).
# "shuffled" is a random order that also spreads duplicate requests across micro-batches.
STREAMS = {
    "stream_validate": (
        inputs.request_log,
        "shuffled",
        requests.start_answering,
        lambda spark, output: requests.read_answers(spark, output).select(
            *RESPONSE_COLUMNS
        ),
    ),
    "stream_end_to_end": (
        inputs.request_log,
        "request_id",
        online_service.start_service,
        lambda spark, output: online_service.read_responses(spark, output).select(
            *ONLINE_SERVICE_COLUMNS
        ),
    ),
    "stream_rule_health": (
        inputs.request_log,
        "shuffled",
        requests.start_health_metrics,
        requests.read_health_metrics,
    ),
    "stream_daily_limit": (
        inputs.history,
        "ingest_seq",
        daily_limit.start_daily_limit,
        lambda spark, output: daily_limit.read_validation_results(spark, output).select(
            "ingest_seq", "daily_accumulated_usd", *VERDICT_COLUMNS
        ),
    ),
    "stream_account_day_totals": (
        inputs.history,
        "shuffled",
        daily_limit.start_day_totals,
        daily_limit.read_day_totals,
    ),
    "stream_review_alert": (
        inputs.results,
        "ingest_seq",
        alerts.start_review_alerts,
        alerts.read_review_alerts,
    ),
    "stream_top_rejected_accounts": (
        inputs.results,
        "in_time",
        accounts.start_top_rejected,
        accounts.read_top_rejected,
    ),
    "stream_account_risk_profile": (
        inputs.results,
        "shuffled",
        accounts.start_risk_profiles,
        accounts.read_risk_profiles,
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(
        awkward.write_edge_case_tables(tmp_path_factory.mktemp("tables"), seed=2)
    )


@pytest.fixture(scope="module")
def stops():
    """Inject write failures and count the attempts for each write."""
    attempts = Counter()
    original_move = Location.move_to
    original_append = change_log.append

    def failing_move(source, target):
        if not (source.name.startswith("_draft") and source.is_folder()):
            return original_move(source, target)
        attempts[target.path] += 1
        if attempts[target.path] % 2 == 0:
            original_move(source, target)
        raise RuntimeError(STOP_MESSAGE)

    def failing_append(changes, path, batch_id, day=None):
        original_append(changes, path, batch_id, day)
        attempts[path, batch_id] += 1
        if attempts[path, batch_id] == 1:
            raise RuntimeError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", failing_move)
        patch.setattr(change_log, "append", failing_append)
        yield
    assert attempts


def restart_until_done(job, *args):
    for _ in range(12):
        try:
            return job(*args)
        except Exception as error:
            if STOP_MESSAGE not in str(error):
                raise
    pytest.fail("the job makes no progress")


def finished(start, *args):
    query = start(*args)
    query.awaitTermination()
    return query


@pytest.fixture(scope="module")
def interrupted_streams(spark, folder, stops):
    def run_stream(load_input, order_by, start, read_output):
        input_df = load_input(spark, folder)
        order_exprs = {
            "shuffled": "bigint(rand(1) * 999)",
            "in_time": "nvl(unix_micros(timestamp), 0)",
        }
        arrivals_df = input_df.selectExpr(
            "*", f"{order_exprs.get(order_by, order_by)} AS arrival"
        )

        def run_with_restarts(stream_df, output):
            restart_until_done(finished, start, stream_df.drop("arrival"), output)
            commits_dir = Path(output.removeprefix("file:")) / "checkpoint" / "commits"
            last_batch_id = max(commits_dir.glob("[0-9]")).name
            for commit_file in commits_dir.glob(f"*{last_batch_id}*"):
                commit_file.unlink()
            return restart_until_done(
                finished, start, stream_df.drop("arrival"), output
            )

        return read_output(
            spark, replay(arrivals_df, "arrival", run_with_restarts)
        ).toArrow()

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {name: pool.submit(run_stream, *job) for name, job in STREAMS.items()}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_written_exactly_once(interrupted_streams, folder, name):
    result = interrupted_streams[name].result()
    conn = connect_duckdb(folder)
    if hasattr(ExpectedResults, name):
        assert_same_rows(collect_rows(result), getattr(ExpectedResults(conn), name)())
    else:
        assert_same_table(
            result, conn.sql(getattr(live_sql, name.upper())).to_arrow_table()
        )


def test_fraud_scores_are_written_exactly_once(spark, folder, stops, tmp_path):
    model_path = str(tmp_path / "model")
    Scorecard.train(inputs.history(spark, folder)).save(spark, model_path)

    def run_with_restarts(stream_df, output):
        return restart_until_done(
            finished, requests.start_scoring, stream_df, output, model_path
        )

    output = replay(
        inputs.request_log(spark, folder), "request_id", run_with_restarts, 2
    )
    scores_df = requests.read_scores(spark, output)
    check_result("stream_fraud_score", scores_df.drop("received_at").toArrow(), folder)


def test_review_cases_join_decisions_in_either_arrival_order(spark, folder, stops):
    def run_with_restarts(*args):
        return restart_until_done(finished, review_cases.start_review_cases, *args)

    results_df = inputs.results(spark, folder)
    decisions_df = inputs.read_decision_log(spark, folder)
    output = replay_streams(
        [(results_df, "ingest_seq"), (decisions_df, "decision_id")],
        run_with_restarts,
        2,
    )
    cases_df = review_cases.read_review_cases(spark, output)
    check_result("stream_review_cases", cases_df.toArrow(), folder)


def test_folder_results_are_written_exactly_once(spark, folder, stops):
    def run_with_restarts(*args):
        return restart_until_done(finished, drop_folder.start_folder_results, *args)

    output = drop_folder.replay_deliveries(
        read_table(spark, folder, "csv_files"), run_with_restarts, 2
    )
    results_df = drop_folder.read_folder_results(spark, output)
    actual_df = results_df.select(
        "file_id", "record_no", "transaction_id", *VERDICT_COLUMNS[:2]
    )
    expected = [
        row[:5]
        for row in ExpectedResults(connect_duckdb(folder)).stream_folder_results()
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_stream_rejects_existing_output_without_checkpoint(spark, tmp_path):
    (tmp_path / "day_totals").mkdir()
    with pytest.raises(FileExistsError):
        daily_limit.start_day_totals(
            spark.readStream.format("rate").load(), str(tmp_path)
        )


def test_drop_folder_processes_each_file_name_once(spark, folder, stops, tmp_path):
    deliveries_df = read_table(spark, folder, "csv_files")
    redeliveries_df = deliveries_df.selectExpr(
        "file_id + 1000 AS file_id", "file_name", "'a\\n1' AS content"
    )
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    for batch_df in (deliveries_df, redeliveries_df):
        unpack_deliveries(batch_df, inbox)
        restart_until_done(finished, drop_folder.start_watching, spark, inbox, output)
    expected = ExpectedResults(connect_duckdb(folder)).stream_csv_folder()
    file_log_df = restore_file_names(
        drop_folder.read_file_log(spark, output), deliveries_df
    )
    assert_same_rows(collect_rows(file_log_df), expected)
    assert drop_folder.read_file_results(spark, output).count() == sum(
        row[1] for row in expected
    )


def test_apply_deliveries_is_idempotent_and_independent_of_batching(
    spark, folder, stops, tmp_path
):
    history_df = inputs.history(spark, folder)
    for batch_df in (upkeep.split_into_runs(history_df, 4)[0], history_df, history_df):
        table = restart_until_done(upkeep.apply_deliveries, batch_df, str(tmp_path))
    expected = (
        connect_duckdb(folder).sql(live_sql.INCREMENTAL_VALIDATION).to_arrow_table()
    )
    assert_same_table(table.read().select(expected.column_names), expected)


def test_upserts_are_idempotent_and_order_independent(spark, folder, stops, tmp_path):
    results_df = inputs.results(spark, folder)
    early_df, late_df = upkeep.split_into_runs(results_df, 2)
    for batch_df in (late_df, early_df, late_df):
        restart_until_done(upkeep.upsert_latest, batch_df, str(tmp_path))
    latest_df = upkeep.read_latest(spark, str(tmp_path))
    assert_same_table(
        latest_df,
        connect_duckdb(folder).sql(live_sql.UPSERT_LATEST_RESULTS).to_arrow_table(),
    )
    unidentified_count = upkeep.read_unidentified(spark, str(tmp_path)).count()
    assert (
        latest_df.groupBy().sum("deliveries").first()[0] + unidentified_count
        == results_df.count()
    )


def test_backfill_is_idempotent_and_skips_earlier_partitions(
    spark, folder, stops, tmp_path
):
    path = str(tmp_path)
    version = get_latest_version(inputs.read_policy_table(spark, folder))
    history_df = inputs.history(spark, folder)
    initial_write_times = restart_until_done(
        upkeep.apply_deliveries, history_df, path
    ).times_written()
    restart_until_done(upkeep.backfill, spark, path, version)
    table = upkeep.backfill(spark, path, version)
    expected = (
        connect_duckdb(folder).sql(live_sql.BACKFILL_POLICY_CHANGE).to_arrow_table()
    )
    assert_same_table(table.read().select(expected.column_names), expected)
    rewritten_days = [
        day
        for day, time in table.times_written().items()
        if time != initial_write_times[day]
    ]
    assert sorted(rewritten_days) == [f"2025-03-{day:02d}" for day in range(5, 13)]


def test_backfilled_policy_applies_to_later_deliveries(spark, folder, stops, tmp_path):
    history_df = inputs.history(spark, folder)
    path = str(tmp_path)
    *_, previous_version, latest_version = load_policy_versions(
        inputs.read_policy_table(spark, folder), "production"
    )
    restart_until_done(
        upkeep.apply_deliveries, upkeep.split_into_runs(history_df, 2)[0], path
    )
    restart_until_done(upkeep.backfill, spark, path, latest_version)
    table = restart_until_done(upkeep.apply_deliveries, history_df, path)
    expected_sql = (
        f"SELECT * EXCLUDE (previous_status) FROM ({live_sql.BACKFILL_POLICY_CHANGE})"
    )
    expected = connect_duckdb(folder).sql(expected_sql).to_arrow_table()
    assert_same_table(table.read().select(expected.column_names), expected)
    with pytest.raises(ValueError, match="later version"):
        upkeep.backfill(spark, path, previous_version)


def test_late_arriving_row_rewrites_only_its_own_partition(spark, stops, tmp_path):
    def make_row(timestamp, load_date, amount):
        return {
            "timestamp": utc(timestamp),
            "load_date": utc(load_date).date(),
            "amount": amount,
        }

    history_df = transactions(
        spark,
        make_row("2025-03-01T12:00", "2025-03-02", 30_000.0),
        make_row("2025-03-02T12:00", "2025-03-02", 30_000.0),
        make_row("2025-03-01T08:00", "2025-03-03", 30_000.0),
    )
    violated_rules, unaffected_files = [], []
    for batch_df in upkeep.split_into_runs(history_df, 2):
        table = restart_until_done(upkeep.apply_deliveries, batch_df, str(tmp_path))
        violated_rules.append(values(table.read(), "violated_rules"))
        unaffected_files.append(table.read(["2025-03-02"]).inputFiles())
    assert violated_rules == [["", ""], ["RG-002", "", ""]]
    assert unaffected_files[0] == unaffected_files[1]


def test_end_to_end_job_can_be_rerun_after_failure(
    spark, folder, tmp_path, monkeypatch
):
    source = inputs.delivery_folder(spark, folder)
    output = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(publish.reports, "top_rule_by_country")
        publish.run_end_to_end(spark, source, output)
    assert not (tmp_path / "summary").exists()
    summary_df = publish.run_end_to_end(spark, source, output)
    assert_same_rows(
        collect_rows(summary_df),
        ExpectedResults(connect_duckdb(folder)).run_end_to_end(),
    )
