"""Queries that replay historical data in batches through the incremental and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.fraud.model import Scorecard
from ledgersieve.jobs import publish, upkeep
from ledgersieve.plans.inputs import (
    read_decision_log,
    history,
    output,
    read_policy_table,
    request_log,
    results,
)
from ledgersieve.schema import VERDICT_COLUMNS
from ledgersieve.sources.archive import restore_file_names
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.policies import get_latest_version
from ledgersieve.sources.results import parse_results
from ledgersieve.sources.tables import read_table
from ledgersieve.storage import materialize
from ledgersieve.streaming import (
    accounts,
    alerts,
    daily_limit,
    drop_folder,
    online_service,
    requests,
    review_cases,
)
from ledgersieve.streaming.batches import replay, replay_streams

_RUNS = 3
_MOVEMENT_COLUMNS = ("ingest_seq", "account_id", "amount", "timestamp")
_ALERT_COLUMNS = (*_MOVEMENT_COLUMNS, "validation_status")


def incremental_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily deliveries incrementally and return the final results table."""
    path = output(spark, "results")
    for deliveries in upkeep.split_into_runs(history(spark, data_dir), _RUNS):
        upkeep.apply_deliveries(deliveries, path)
    columns = (
        "ingest_seq",
        "tx_date",
        "daily_accumulated_usd",
        "validation_status",
        "violated_rules",
    )
    return DailyTable(spark, path).read().select(*columns)


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deliveries week by week and return every published edition of the four reports."""
    output_dir = output(spark, "compliance")
    for deliveries in upkeep.split_by_week(history(spark, data_dir)):
        publish.publish_edition(deliveries, output_dir)
    return publish.read_editions(spark, output_dir)


def upsert_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries incrementally and return the latest result per transaction id."""
    output_dir = output(spark, "current")
    results_df = results(spark, data_dir).select(
        "transaction_id", *upkeep.LATEST_COLUMNS, "load_date"
    )
    for deliveries in upkeep.split_into_runs(materialize(results_df), _RUNS):
        upkeep.upsert_latest(deliveries, output_dir)
    return upkeep.read_latest(spark, output_dir)


def backfill_policy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the latest production policy's effective time and return the stored results."""
    path = output(spark, "results")
    table = upkeep.apply_deliveries(history(spark, data_dir), path)
    if version := get_latest_version(read_policy_table(spark, data_dir)):
        table = upkeep.backfill(spark, path, version)
    columns = (
        "ingest_seq",
        "policy_id",
        "previous_status",
        "validation_status",
        "violated_rules",
    )
    return table.read().select(*columns)


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results restated by late-arriving data and return counts per delivery."""
    return publish.publish_restatements(
        history(spark, data_dir), output(spark, "restated")
    )


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the request stream and return the result documents."""
    output_dir = replay(
        request_log(spark, data_dir), "request_id", requests.start_answering
    )
    return requests.read_answers(spark, output_dir).select(
        "request_id",
        "transaction_id",
        "status",
        "violations",
        "rules_evaluated",
        "received_at",
    )


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online service's responses, based on its own daily totals, with review alerts."""
    output_dir = replay(
        request_log(spark, data_dir), "request_id", online_service.start_service
    )
    return online_service.read_responses(spark, output_dir).select(
        *(
            "request_id",
            "account_id",
            "day_total",
            "status",
            "violations",
            "rules_evaluated",
        ),
        *("review_tx_24h", "alert"),
    )


def stream_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the history and return each streamed request's status and fraud score."""
    model_path = output(spark, "scorecard")
    Scorecard.train(history(spark, data_dir)).save(spark, model_path)
    output_dir = replay(
        request_log(spark, data_dir),
        "request_id",
        lambda stream, target: requests.start_scoring(stream, target, model_path),
    )
    return requests.read_scores(spark, output_dir).drop("received_at")


def stream_rule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly health metrics for the request stream."""
    output_dir = replay(
        request_log(spark, data_dir), "request_id", requests.start_health_metrics
    )
    return requests.read_health_metrics(spark, output_dir)


def stream_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transaction stream, maintaining daily totals across micro-batches."""
    output_dir = replay(
        history(spark, data_dir), "ingest_seq", daily_limit.start_daily_limit
    )
    results_df = daily_limit.read_validation_results(spark, output_dir)
    return results_df.select("ingest_seq", "daily_accumulated_usd", *VERDICT_COLUMNS)


def stream_account_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction stream and return the final stored totals per account and day."""
    transactions = history(spark, data_dir).select(*_MOVEMENT_COLUMNS)
    output_dir = replay(transactions, "ingest_seq", daily_limit.start_day_totals)
    return daily_limit.read_day_totals(spark, output_dir)


def stream_review_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results stream and return the review alerts it triggers."""
    results_df = results(spark, data_dir).select(*_ALERT_COLUMNS)
    output_dir = replay(results_df, "ingest_seq", alerts.start_review_alerts)
    return alerts.read_review_alerts(spark, output_dir)


def stream_top_rejected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results stream and return the accounts with the most rejections."""
    results_df = results(spark, data_dir).select(*_ALERT_COLUMNS)
    output_dir = replay(results_df, "ingest_seq", accounts.start_top_rejected)
    return accounts.read_top_rejected(spark, output_dir)


def stream_account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results stream and return the final account risk profiles."""
    results_df = results(spark, data_dir).select(
        *_ALERT_COLUMNS, "transaction_id", "is_flagged", "account_age_days"
    )
    output_dir = replay(results_df, "ingest_seq", accounts.start_risk_profiles)
    return accounts.read_risk_profiles(spark, output_dir)


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV deliveries into a watched directory and return the file log."""
    deliveries = read_table(spark, data_dir, "csv_files")
    output_dir = drop_folder.replay_deliveries(deliveries, drop_folder.start_watching)
    return restore_file_names(drop_folder.read_file_log(spark, output_dir), deliveries)


def stream_folder_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV deliveries into a watched directory and return the combined results table."""
    deliveries = read_table(spark, data_dir, "csv_files")
    output_dir = drop_folder.replay_deliveries(
        deliveries, drop_folder.start_folder_results
    )
    return parse_results(drop_folder.read_folder_results(spark, output_dir)).select(
        *("file_id", "record_no", "transaction_id"),
        *("validation_status", "violated_rules", "violations", "extras"),
    )


def stream_review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results and review decision streams and return the final state of each case."""
    results_df = results(spark, data_dir).select(
        "ingest_seq", "account_id", "validation_status", "violated_rules"
    )
    tables = [
        (results_df, "ingest_seq"),
        (read_decision_log(spark, data_dir), "decision_id"),
    ]
    output_dir = replay_streams(tables, review_cases.start_review_cases)
    return review_cases.read_review_cases(spark, output_dir)
