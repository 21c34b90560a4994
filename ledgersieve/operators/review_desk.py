"""Manual review decisions and review queue wait times."""

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgersieve.functions import clock
from ledgersieve.functions.parsing import stripped
from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.operators.monitoring import get_review_queue
from ledgersieve.operators.order_statistics import compute_exact_percentiles
from ledgersieve.operators.period import ONE_DAY
from ledgersieve.operators.skew import join_null_safe
from ledgersieve.storage import materialize

_MICROS_PER_HOUR = clock.duration_micros(timedelta(hours=1))


def filter_final_decisions(decision_log: DataFrame) -> DataFrame:
    """Return the timestamped log entries that release or decline a transaction."""
    outcome = f"upper({stripped('outcome')})"
    is_released = f"{outcome} = 'RELEASED'"
    return (
        decision_log.dropna(subset=["ingest_seq", "decided_at"])
        .where(f"{outcome} IN ('RELEASED', 'DECLINED')")
        .select("ingest_seq", "decision_id", "decided_at", *named(released=is_released))
    )


def compute_queue_ageing(
    results: DataFrame, decision_log: DataFrame, service_level: timedelta = ONE_DAY
) -> DataFrame:
    """Compute wait times and SLA breaches of review cases for each UTC transaction date.

    Wait time runs from a case's timestamp to its first decision. For an open case it runs to
    ``as_of``, the latest timestamp in either table. Negative wait times are clamped to zero.
    """
    timestamps_df = results.select("timestamp").union(decision_log.select("decided_at"))
    as_of = clock.timestamp_literal(
        timestamps_df.selectExpr("unix_micros(max(timestamp))").first()[0]
    )
    first_decisions = (
        filter_final_decisions(decision_log)
        .groupBy("ingest_seq")
        .agg(*named(at="min(decided_at)"))
    )
    wait_micros = (
        f"greatest(unix_micros(coalesce(at, {as_of})) - unix_micros(timestamp), 0)"
    )
    cases = materialize(
        get_review_queue(results)
        .select("ingest_seq", "timestamp", "tx_date")
        .join(first_decisions, "ingest_seq", "left")
        .select("tx_date", *named(is_open="at IS NULL", wait=wait_micros))
    )
    sla_breached = f"wait > {literal(clock.duration_micros(service_level))}"
    daily_metrics = cases.groupBy("tx_date").agg(
        *named(
            cases="count(*)",
            still_open="count_if(is_open)",
            decided_late=f"count_if(NOT is_open AND {sla_breached})",
            open_overdue=f"count_if(is_open AND {sla_breached})",
            missed_rate=f"count_if({sla_breached}) / count(*)",
            oldest="max(IF(is_open, wait, NULL))",
        )
    )
    wait_hours_df = cases.where("NOT is_open").select(
        "tx_date", *named(value=f"wait / {_MICROS_PER_HOUR}")
    )
    percentiles_df = compute_exact_percentiles(
        wait_hours_df, ["tx_date"], p50_wait_hours=50, p90_wait_hours=90
    ).drop("n")
    joined_df = join_null_safe(daily_metrics, percentiles_df, ["tx_date"], "left")
    return extend(
        joined_df, oldest_open_hours=f"oldest / {_MICROS_PER_HOUR}", as_of=as_of
    ).drop("oldest")
