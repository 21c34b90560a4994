"""Compliance queries: reports, alerts and review queues."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import publish
from ledgersieve.jobs.batch import validate_table
from ledgersieve.operators import monitoring, period, reports
from ledgersieve.operators.review_desk import compute_queue_ageing
from ledgersieve.operators.validation import validate
from ledgersieve.plans.inputs import (
    read_decision_log,
    history,
    output,
    load_recent_results,
    results,
)


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven days of results up to the latest transaction, flagging the last 24 hours."""
    return period.filter_trailing_period(*load_recent_results(spark, data_dir)).select(
        "ingest_seq",
        "account_id",
        "timestamp",
        "anchor",
        "in_last_24h",
        "validation_status",
    )


def top_rejected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by total rejected amount in the last seven days."""
    return reports.top_rejected_accounts(*load_recent_results(spark, data_dir))


def rejection_rate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume and rejection rate per transaction type and merchant category."""
    return reports.compute_rejection_rates(results(spark, data_dir))


def rejection_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejection rate pivot table and return an array of cells per transaction type."""
    return publish.publish_rate_pivot(results(spark, data_dir), output(spark, "pivot"))


def top_rule_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently violated rule in each country, including ties."""
    return reports.top_rule_by_country(results(spark, data_dir))


def review_burst_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with more than three transactions in review in the last 24 hours."""
    return reports.review_burst_alert(
        *load_recent_results(spark, data_dir, period.ONE_DAY)
    )


def review_burst_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's peak 24-hour review count and when the alert would first have fired."""
    return monitoring.backtest_review_burst_alert(results(spark, data_dir))


def review_queue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manual review queue by day and return case counts per day and reason."""
    return publish.publish_review_queue(
        validate(history(spark, data_dir)), output(spark, "queue")
    )


def review_queue_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review wait times per day and count the cases that wait over 24 hours."""
    return compute_queue_ageing(
        results(spark, data_dir), read_decision_log(spark, data_dir)
    )


def daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account-days over the daily limit, with the first transaction to breach it."""
    return monitoring.find_daily_limit_breaches(history(spark, data_dir))


def daily_status_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rejection rate and flag spikes above the prior seven-day baseline."""
    return monitoring.monitor_daily_rejection_rate(results(spark, data_dir))


def kyc_priority_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new, high-frequency accounts for enhanced KYC checks."""
    return monitoring.rank_accounts_for_kyc(history(spark, data_dir))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the validation results, publish the compliance reports, and return the report rows."""
    run = validate_table(history(spark, data_dir), output(spark, "results"))
    return publish.build_report_digest(
        publish.publish_reports(run.results, output(spark, "reports"))
    )
