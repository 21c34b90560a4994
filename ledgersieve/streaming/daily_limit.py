"""Streaming jobs that maintain daily account totals and enforce the daily limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions import money
from ledgersieve.functions.clock import day_order
from ledgersieve.functions.sql import named
from ledgersieve.operators.skew import filter_by_matching_keys
from ledgersieve.operators.totals import compute_account_day_totals
from ledgersieve.operators.validation import validate_in_arrival_order
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.sources.results import serialize_results
from ledgersieve.storage import materialize
from ledgersieve.streaming import batches, change_log

_ACCOUNT_DAY_KEY = ["account_id", "tx_date"]
_TOTALS_SCHEMA = f"""account_id string, tx_date date, n_tx bigint, total {money.MONEY_TYPE},
    last_timestamp timestamp"""
_TOTALS_MERGE_EXPRS = {
    "n_tx": "sum(n_tx)",
    "total": money.sum_money("total"),
    "last_timestamp": "max(last_timestamp)",
}


def start_day_totals(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each account's total per UTC day for daily limit lookups."""
    totals = compute_account_day_totals(transactions)
    return change_log.start(totals, output, "day_totals", every, day="tx_date")


def read_day_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current daily totals from the output of any job that maintains them."""
    entries = change_log.read_days(spark, f"{output}/day_totals", _TOTALS_SCHEMA)
    value_columns = ("n_tx", *named(day_total=money.value("total")), "last_timestamp")
    return change_log.current(entries, _ACCOUNT_DAY_KEY).select(
        *_ACCOUNT_DAY_KEY, *value_columns
    )


def start_daily_limit(
    transactions: DataFrame,
    output: str,
    policy: Policy = SHIPPED,
    every: str | None = None,
) -> StreamingQuery:
    """Validate transactions in ``ingest_seq`` order, accumulating daily totals across batches.

    A late row counts toward the total for its transaction date, with no lateness cutoff. Earlier
    results are never revised.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def validate_batch() -> DataFrame:
            opening_totals, max_group_size = update_daily_totals(
                batch, output, batch_id
            )
            validated = validate_in_arrival_order(
                batch, policy, opening=opening_totals, busiest=max_group_size
            )
            return serialize_results(validated)

        batches.append_once(
            batch.sparkSession, f"{output}/verdicts", batch_id, validate_batch
        )

    return batches.start(transactions, output, process_batch, every)


def read_validation_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the validated transactions with their violations and the total used to check each."""
    return batches.read_appended_batches(spark, f"{output}/verdicts")


def update_daily_totals(
    batch: DataFrame, output: str, batch_id: int
) -> tuple[DataFrame | None, int]:
    """Append the closing totals of the batch's account-days to the change log.

    Return their opening totals (None for the first batch) and the row count of the batch's largest
    account-day group. An account's undated rows count as one group.

    Spark's keyed state would send all rows of a hot account to one task. Looking up the totals
    instead lets those rows be split across tasks. Only the batch's date partitions are read.
    """
    spark = batch.sparkSession
    path = f"{output}/day_totals"
    batch_totals = materialize(compute_account_day_totals(batch, undated=True))
    dates, max_group_size = batch_totals.selectExpr(
        "collect_set(string(tx_date))", "max(n_tx)"
    ).first()
    dated_totals = batch_totals.where("tx_date IS NOT NULL")
    batch_days = set(map(day_order, dates))
    logged_totals = change_log.read_days(
        spark, path, _TOTALS_SCHEMA, lambda day: day in batch_days
    )
    opening_totals = None
    closing_totals = dated_totals
    if batch_id > 0:
        prior_totals = filter_by_matching_keys(
            logged_totals.where(f"batch < {batch_id}"), dated_totals, _ACCOUNT_DAY_KEY
        )
        opening_totals = materialize(change_log.current(prior_totals, _ACCOUNT_DAY_KEY))
        closing_totals = (
            dated_totals.union(opening_totals)
            .groupBy(*_ACCOUNT_DAY_KEY)
            .agg(*named(**_TOTALS_MERGE_EXPRS))
        )
    change_log.append(closing_totals, path, batch_id, day="tx_date")
    return opening_totals, max_group_size or 0
