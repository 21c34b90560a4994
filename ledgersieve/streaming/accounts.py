"""Streaming account aggregates over validation results: top rejected accounts and risk profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions import clock, money
from ledgersieve.functions.sql import extend, named
from ledgersieve.operators.period import Period
from ledgersieve.operators.profiling import account_risk_profile
from ledgersieve.operators.reports import (
    get_top_rejected_accounts,
    aggregate_rejections,
)
from ledgersieve.storage import save_table
from ledgersieve.streaming import batches, change_log

_REJECTIONS_SCHEMA = (
    f"account_id string, rejected_tx bigint, amounts bigint, total {money.MONEY_TYPE}"
)
_REJECTIONS_MERGE_EXPRS = {
    "rejected_tx": "sum(rejected_tx)",
    "amounts": "sum(amounts)",
    "total": money.sum_money("total"),
}


def start_top_rejected(
    results: DataFrame, output: str, top: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain the top rejected accounts over a seven-day window ending at the latest timestamp.

    Each batch logs its rejections at two grains: per account and day for full days, and per
    timestamp for the partial day at the start of the window. Earlier days are never read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        week = _advance_week_window(batch_df, f"{output}/anchors", batch_id)
        recent_df = extend(week.rows(batch_df), tx_date=clock.utc_date("timestamp"))
        for name, grain_cols in (("days", []), ("instants", ["timestamp"])):
            rejections_df = aggregate_rejections(
                recent_df, "tx_date", *grain_cols, "account_id"
            )
            change_log.append(
                rejections_df, f"{output}/{name}", batch_id, day="tx_date"
            )
        top_df = get_top_rejected_accounts(
            _aggregate_rejections_by_account(batch_df.sparkSession, output, week), top
        )
        save_table(
            extend(top_df, anchor=clock.timestamp_literal(week.anchor)), f"{output}/top"
        )

    return batches.start(results, output, process_batch, every)


def read_top_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Read the current top rejected accounts. The ``anchor`` column is the end of the window."""
    top_df = spark.read.parquet(f"{output}/top")
    return top_df.orderBy(
        F.desc_nulls_last("total_rejected_usd"), F.asc_nulls_last("account_id")
    )


def start_risk_profiles(
    results: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a risk profile for every account. Each batch writes one row per account in it."""
    return change_log.start(account_risk_profile(results), output, "profiles", every)


def read_risk_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest risk profile for each account."""
    return change_log.current(spark.read.parquet(f"{output}/profiles"), ["account_id"])


def _advance_week_window(batch_df: DataFrame, path: str, batch_id: int) -> Period:
    spark = batch_df.sparkSession
    timestamps_df = batch_df.select("timestamp")
    if batch_id > 0:
        timestamps_df = timestamps_df.union(
            spark.read.schema(timestamps_df.schema).parquet(
                f"{path}/batch={batch_id - 1}"
            )
        )
    latest_df = timestamps_df.agg(*named(timestamp="max(timestamp)"))
    return Period.up_to_latest(
        batches.append_once(spark, path, batch_id, lambda: latest_df)
    )


def _aggregate_rejections_by_account(
    spark: SparkSession, output: str, week: Period
) -> DataFrame:
    """Sum the week's rejections, using per-timestamp rows for day one and daily totals after it."""
    first_day = week.first_day
    timestamped_schema = f"timestamp timestamp, {_REJECTIONS_SCHEMA}"
    partial_day_df = change_log.read_days(
        spark, f"{output}/instants", timestamped_schema, lambda day: day == first_day
    )
    full_days_df = change_log.read_days(
        spark, f"{output}/days", _REJECTIONS_SCHEMA, lambda day: day > first_day
    )
    # Deduplicate rows that a replayed batch logged twice.
    entries_df = (
        week.rows(partial_day_df)
        .unionByName(full_days_df, allowMissingColumns=True)
        .distinct()
    )
    return entries_df.groupBy("account_id").agg(*named(**_REJECTIONS_MERGE_EXPRS))
