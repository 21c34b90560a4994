"""Incremental jobs that update stored results as deliveries arrive and policies change.

A delivery is the set of rows with one ``load_date``. Each job commits its progress metadata in the
same update as the data, so it can be interrupted and rerun without losing or duplicating rows.
Deliveries must be complete: a redelivery with different rows is rejected.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions import clock
from ledgersieve.functions.clock import day_order
from ledgersieve.functions.parsing import is_blank
from ledgersieve.functions.sql import extend, literal, named, quoted
from ledgersieve.operators.skew import join_lookup_table
from ledgersieve.operators.validation import validate_alone
from ledgersieve.operators.versions import validate_as_of
from ledgersieve.policy import SHIPPED, Policy, PolicyVersion
from ledgersieve.schema import ARRIVAL_ORDER, RESULT_COLUMNS
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.policies import version_to_json, version_from_json
from ledgersieve.sources.results import serialize_results
from ledgersieve.storage import freeing_stages, materialize

_TX_DATE = clock.utc_date("timestamp")
_STORED_TOTAL = "daily_accumulated_usd"
_ACCOUNT_DAY = ["account_id", "tx_date"]

# Rows without a timestamp are never updated, so they are partitioned by delivery and written once.
_UNDATED = "undated-"
_BY_DAY = f"coalesce(string({_TX_DATE}), concat('{_UNDATED}', load_date))"
_BY_DELIVERY = "string(load_date)"

LATEST_COLUMNS = (
    "ingest_seq",
    "account_id",
    "amount",
    "is_flagged",
    "validation_status",
    "violated_rules",
)
_ONE_DELIVERY = {
    "row": f"struct({', '.join(LATEST_COLUMNS)})",
    "first_ingest_seq": "ingest_seq",
    "deliveries": "1L",
}
_COMBINE_DELIVERIES = {
    "row": "max(row)",
    "first_ingest_seq": "min(first_ingest_seq)",
    "deliveries": "sum(deliveries)",
}


def list_delivery_dates(transactions: DataFrame) -> list[str]:
    """Return the distinct delivery dates, oldest first."""
    rows = (
        transactions.select("load_date")
        .distinct()
        .selectExpr("string(load_date)")
        .collect()
    )
    return sorted((row[0] for row in rows), key=day_order)


def split_into_runs(transactions: DataFrame, num_runs: int) -> list[DataFrame]:
    """Split transactions into up to ``num_runs`` groups (at least 1) of consecutive deliveries."""
    dates = list_delivery_dates(transactions)
    num_runs = max(1, min(num_runs, len(dates)))
    groups = [
        dates[i * len(dates) // num_runs : (i + 1) * len(dates) // num_runs]
        for i in range(num_runs)
    ]
    return [_filter_by_load_dates(transactions, group) for group in groups]


def split_by_week(transactions: DataFrame) -> list[DataFrame]:
    """Split transactions by delivery week (Monday to Sunday), oldest first."""
    week_start = "date_sub(load_date, weekday(load_date))"
    weeks = transactions.groupBy(*named(monday=week_start)).agg(
        *named(dates="collect_set(string(load_date))")
    )
    sorted_weeks = weeks.orderBy("monday").select("dates").collect()
    return [_filter_by_load_dates(transactions, week.dates) for week in sorted_weeks]


def apply_deliveries(
    transactions: DataFrame, path: str, policy: Policy = SHIPPED
) -> DailyTable:
    """Validate unapplied deliveries and merge them into the results table at ``path``.

    The table stores serialized results, including reasons, so reports can be published from it.
    ``policy`` is the default for rows that no backfilled version covers.
    """
    table = DailyTable(transactions.sparkSession, path, _BY_DAY)
    new_df, applied = _find_unapplied_deliveries(
        transactions, _fingerprint_deliveries(transactions), table
    )

    def validate_rows(rows: DataFrame) -> DataFrame:
        results = validate_as_of(
            rows, _backfilled_versions(table), policy, reasons=True
        )
        status_expr = (
            "coalesce(IF(policy_id IS NULL, NULL, previous_status), validation_status)"
        )
        return serialize_results(extend(results, previous_status=status_expr))

    if new_df is not None:
        rows = extend(new_df, previous_status="string(NULL)", tx_date=_TX_DATE)
        merge_results(table, rows, validate_rows, ARRIVAL_ORDER, deliveries=applied)
    return table


def merge_results(
    table: DailyTable,
    new: DataFrame,
    validate_fn: Callable[[DataFrame], DataFrame],
    order: Sequence[str],
    **notes: Any,
) -> None:
    """Merge rows into a results table partitioned by ``tx_date`` and revalidate affected rows.

    A late-arriving row raises the running totals of later rows for the same account and day, so
    only those account-days are revalidated. Other rows in their partitions are copied unchanged,
    and other partitions are not read. ``order`` lists the columns of a unique sort key, used to
    spread a skewed account across tasks.
    """
    rows, unchanged_df = new, None
    with freeing_stages():
        affected_days, new_keys = table.touched_by(new, _ACCOUNT_DAY)
        if affected_days:
            affected_keys = extend(
                new_keys.where("tx_date IS NOT NULL"), __touched="true"
            )
            stored_df = join_lookup_table(
                table.read(affected_days), affected_keys, _ACCOUNT_DAY, order, "left"
            )
            unchanged_df = stored_df.where("__touched IS NULL").drop("__touched")
            # Validation takes up to three passes; materialize to scan and join the partitions once.
            affected_df = materialize(
                stored_df.where("__touched").select(*map(quoted, new.columns))
            )
            rows = new.union(affected_df)
        table.replace(validate_fn(rows), unchanged_df, **notes)


def list_date_partitions(table: DailyTable) -> list[str]:
    """Return the partitions of a results table, oldest first, excluding undated ones."""
    return sorted(
        (day for day in table.days if not day.startswith(_UNDATED)), key=day_order
    )


def list_partitions_from(table: DailyTable, first_day: tuple[int, ...]) -> list[str]:
    """Return the date partitions on or after ``first_day``, given as a ``day_order`` sort key."""
    return [day for day in list_date_partitions(table) if day_order(day) >= first_day]


def backfill(spark: SparkSession, path: str, version: PolicyVersion) -> DailyTable:
    """Revalidate the results table at ``path`` from the time ``version`` took effect.

    Revalidated rows get its ``policy_id`` and keep their old status as ``previous_status``. Earlier
    partitions are untouched, and the stored daily totals remain valid. Versions must be backfilled
    in precedence order.
    """
    table = DailyTable(spark, path, _BY_DAY)
    applied_versions = _backfilled_versions(table)
    if any(other.policy_id == version.policy_id for other in applied_versions):
        return table
    if any(other.precedence > version.precedence for other in applied_versions):
        raise ValueError(
            f"a later version than {version.policy_id} has been backfilled already"
        )

    stored_df = table.read(
        list_partitions_from(
            table, day_order(clock.format_utc_date(version.effective_from))
        )
    )
    update_columns = [*RESULT_COLUMNS, "policy_id", "previous_status"]
    before_df = extend(stored_df, __before=f"struct({', '.join(update_columns)})").drop(
        *update_columns
    )
    after_df = extend(
        serialize_results(
            validate_alone(before_df, version.policy, supplied_total=_STORED_TOTAL)
        ),
        policy_id=literal(version.policy_id),
        previous_status="__before.validation_status",
    )
    is_effective = f"timestamp >= {clock.timestamp_literal(version.effective_from)}"
    rows = extend(
        after_df,
        **{
            name: f"IF({is_effective}, {name}, __before.{name})"
            for name in update_columns
        },
    )
    history = [version_to_json(applied) for applied in (*applied_versions, version)]
    table.replace(kept=rows.select(*map(quoted, stored_df.columns)), policies=history)
    return table


def upsert_latest(results: DataFrame, output: str) -> None:
    """Upsert new deliveries of results into a merge-on-read table keyed by transaction id.

    The entire row with the highest ``ingest_seq`` takes precedence, so deliveries may arrive in any
    order. Rows without an id go to the ``quarantine`` table under ``output``. Each delivery writes
    one row per id it contains, without reading any stored rows.
    """
    spark = results.sparkSession
    deliveries = _fingerprint_deliveries(results)
    is_missing_id = is_blank("transaction_id")

    quarantine = DailyTable(spark, f"{output}/quarantine", _BY_DELIVERY)
    new_df, applied = _find_unapplied_deliveries(results, deliveries, quarantine)
    if new_df is not None:
        quarantine.replace(new_df.where(is_missing_id), deliveries=applied)

    latest = DailyTable(spark, f"{output}/latest", _BY_DELIVERY)
    new_df, applied = _find_unapplied_deliveries(results, deliveries, latest)
    if new_df is not None:
        keys = ("load_date", "transaction_id")
        rows = new_df.where(f"NOT {is_missing_id}").select(
            *keys, *named(**_ONE_DELIVERY)
        )
        latest.replace(
            rows.groupBy(*keys).agg(*named(**_COMBINE_DELIVERIES)), deliveries=applied
        )


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest result for each transaction id from the ``upsert_latest`` table."""
    stored_df = DailyTable(spark, f"{output}/latest").read()
    latest_df = stored_df.groupBy("transaction_id").agg(*named(**_COMBINE_DELIVERIES))
    return latest_df.select("transaction_id", "row.*", "first_ingest_seq", "deliveries")


def read_unidentified(spark: SparkSession, output: str) -> DataFrame:
    """Read the results that ``upsert_latest`` quarantined for a missing transaction id."""
    return DailyTable(spark, f"{output}/quarantine").read()


def _backfilled_versions(table: DailyTable) -> list[PolicyVersion]:
    return [
        version_from_json(serialized) for serialized in table.notes.get("policies", [])
    ]


def _filter_by_load_dates(transactions: DataFrame, dates: list[str]) -> DataFrame:
    date_literals = ", ".join(f"DATE '{date}'" for date in dates)
    return transactions.where(f"load_date IN ({date_literals})" if dates else "false")


def _fingerprint_deliveries(rows: DataFrame) -> dict[str, str]:
    """Return a fingerprint per delivery, built from its row count and ``ingest_seq`` hashes."""
    fingerprint = named(
        fingerprint="concat(count(*), ':', bit_xor(xxhash64(ingest_seq)))"
    )
    return dict(
        rows.groupBy(*named(day="string(load_date)")).agg(*fingerprint).collect()
    )


def _find_unapplied_deliveries(
    rows: DataFrame, deliveries: dict[str, str], table: DailyTable
) -> tuple[DataFrame | None, dict[str, str]]:
    """Return the unapplied rows (None if the table is up to date) and the merged fingerprints."""
    applied = table.notes.get("deliveries", {})
    if changed_dates := [
        day
        for day, current in deliveries.items()
        if applied.get(day, current) != current
    ]:
        raise ValueError(
            f"the deliveries of {', '.join(changed_dates)} were applied with other rows"
        )
    new_dates = [day for day in deliveries if day not in applied]
    if table.exists and not new_dates:
        return None, applied
    return _filter_by_load_dates(rows, new_dates), applied | deliveries
