"""Shared inputs for the named queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.period import ONE_WEEK, Period
from ledgersieve.operators.validation import validate
from ledgersieve.schema import FIELDS
from ledgersieve.sources.archive import unpack_deliveries
from ledgersieve.sources.tables import read_table
from ledgersieve.storage import create_scratch_folder

CSV_COLUMNS = (*FIELDS, "memo")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transaction history."""
    return read_table(spark, data_dir, "bank_transactions")


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, in which all transaction fields are strings."""
    return read_table(spark, data_dir, "raw_transactions")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the online validation request log."""
    return read_table(spark, data_dir, "validation_requests")


def read_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual review decision log."""
    return read_table(spark, data_dir, "review_decisions")


def read_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored policy versions."""
    return read_table(spark, data_dir, "rule_policies")


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transaction history against the default policy, omitting violation messages."""
    return validate(history(spark, data_dir), reasons=False)


def load_recent_results(
    spark: SparkSession, data_dir: str, lookback: timedelta = ONE_WEEK
) -> tuple[DataFrame, Period]:
    """Return ``(results, period)`` for the trailing period's days without scanning earlier days."""
    transactions = history(spark, data_dir)
    period = Period.up_to_latest(transactions, lookback)
    return validate(period.whole_days(transactions), reasons=False), period


def delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived CSV deliveries into a directory and return its path."""
    return unpack_deliveries(
        read_table(spark, data_dir, "csv_files"), output(spark, "deliveries")
    )


def output(spark: SparkSession, name: str) -> str:
    """Return an output path in a new scratch directory."""
    return f"{create_scratch_folder(spark, name)}/{name}"
