"""Jobs that publish reports and analyses from saved results, one Parquet table per directory.

Each write overwrites the previous version of its table, so an interrupted job is safe to rerun.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.clock import day_order
from ledgersieve.functions.sql import extend, literal
from ledgersieve.jobs.batch import validate_csv_files
from ledgersieve.jobs.upkeep import (
    apply_deliveries,
    list_date_partitions,
    list_partitions_from,
)
from ledgersieve.operators import amounts, effectiveness, monitoring, profiling, reports
from ledgersieve.operators.period import ONE_DAY, Period
from ledgersieve.operators.restatements import (
    find_restatements,
    count_restatements_by_delivery,
)
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.sizing import repartition_for_write
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.results import register_results_view, parse_results
from ledgersieve.storage import Location, is_complete, save_table, materialize

logger = logging.getLogger(__name__)

# The columns of each report that map to the digest's subject, detail, n and figure columns.
_DIGEST_COLUMNS = {
    "top_rejected_accounts": (
        "account_id",
        "NULL",
        "rejected_tx",
        "total_rejected_usd",
    ),
    "rejection_rate_long": (
        "transaction_type",
        "merchant_category",
        "total_tx",
        "rejection_rate_pct",
    ),
    "top_rule_by_country": ("country_code", "most_frequent_rule", "violations", "NULL"),
    "review_burst_alert": ("account_id", "NULL", "review_tx_24h", "total_amount_usd"),
}

_REPORTED_COLUMNS = (
    "account_id",
    "amount",
    "transaction_type",
    "timestamp",
    "country_code",
    "merchant_category",
    "validation_status",
    "violated_rules",
)

_MAX_CONCURRENT_WRITES = 6


def publish_reports(saved_results: DataFrame, output: str) -> dict[str, DataFrame]:
    """Register the results as a SQL view and write the four compliance reports and rate pivot."""
    tables = _write_reports(register_results_view(saved_results), output)
    pivot_df = reports.rejection_rate_pivot(tables["rejection_rate_long"])
    save_table(pivot_df, f"{output}/rejection_rate_pivot")
    return tables


def publish_edition(
    deliveries: DataFrame, output: str, policy: Policy = SHIPPED
) -> None:
    """Apply new deliveries to the results table under ``output`` and publish reports from it.

    Reports are written to ``editions/<latest delivery>``. The digest is written last and marks the
    edition as complete, after which it is never rewritten. Only the last week and the changed
    partitions of the results are read; full-history reports use the ``daily_counts`` aggregates.
    """
    spark = deliveries.sparkSession
    table = apply_deliveries(deliveries, f"{output}/results", policy)
    edition = max(table.notes["deliveries"], key=day_order, default=None)
    edition_dir = f"{output}/editions/{edition}"

    def read_period(period: Period) -> DataFrame:
        return parse_results(table.read(list_partitions_from(table, period.first_day)))

    if edition and not is_complete(spark, f"{edition_dir}/digest"):
        counts = _refresh_daily_counts(table, f"{output}/daily_counts")
        week = Period.up_to_latest(counts.read(list_date_partitions(counts)[-1:]))
        digest = build_report_digest(
            _write_reports(counts.read(), edition_dir, "weight", week, read_period)
        )
        save_table(
            digest.selectExpr(f"DATE '{edition}' AS edition", "*"),
            f"{edition_dir}/digest",
        )


def read_editions(spark: SparkSession, output: str) -> DataFrame:
    """Read the digests of all completed editions."""
    editions = Location(spark, f"{output}/editions")
    digest_paths = [f"{editions.path}/{name}/digest" for name in editions.children()]
    schema = "edition date, report string, subject string, detail string, n bigint, figure double"
    return spark.read.schema(schema).parquet(
        *(p for p in digest_paths if is_complete(spark, p))
    )


def build_report_digest(published: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four published reports under a common schema."""
    report_dfs = [
        published[report].selectExpr(
            f"{literal(report)} AS report",
            f"{subject} AS subject",
            f"string({detail}) AS detail",
            f"{n} AS n",
            f"double({figure}) AS figure",
        )
        for report, (subject, detail, n, figure) in _DIGEST_COLUMNS.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def publish_analysis(
    transactions: DataFrame,
    saved_results: DataFrame,
    output: str,
    policy: Policy = SHIPPED,
) -> dict[str, DataFrame]:
    """Write the quality, amount, time, rule, account and fraud tables, and return them by name."""
    results = parse_results(saved_results)
    logger.info(
        "analysing %d transactions and %d results",
        transactions.count(),
        results.count(),
    )
    outcomes = materialize(effectiveness.count_outcomes(results))
    tables = _write_tables_concurrently(
        results.sparkSession,
        output,
        amount_box_by_type=lambda: amounts.compute_box_stats_by_type(results),
        amount_outliers=lambda: amounts.amount_outliers(results),
        amount_percentiles=lambda: amounts.amount_percentiles(results),
        amount_histogram=lambda: amounts.compute_amount_histogram(results),
        column_quality=lambda: profiling.profile_columns(transactions),
        dataset_overview=lambda: profiling.dataset_overview(results),
        account_risk_profile=lambda: profiling.account_risk_profile(results),
        hourly_volume=lambda: profiling.hourly_volume(results),
        weekday_volume=lambda: profiling.weekday_volume(results),
        status_summary=lambda: effectiveness.status_summary(outcomes),
        rule_violation_counts=lambda: effectiveness.count_rule_violations(
            outcomes, policy
        ),
        rule_correlation=lambda: effectiveness.compute_rule_correlation(
            outcomes, policy
        ),
        rule_cooccurrence=lambda: effectiveness.compute_rule_cooccurrence(
            outcomes, policy
        ),
        detection_metrics=lambda: effectiveness.detection_metrics(outcomes),
        fraud_rate_by_status=lambda: effectiveness.fraud_rate_by_status(outcomes),
        rule_fraud_lift=lambda: effectiveness.rule_fraud_lift(outcomes, policy),
    )
    top_accounts = profiling.top_risky_accounts(tables["account_risk_profile"])
    return tables | {
        "top_risky_accounts": save_table(top_accounts, f"{output}/top_risky_accounts")
    }


def get_key_metrics(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return 18 key metrics from the published analysis as (``metric``, ``figure``) rows."""
    metrics_by_table = {
        "dataset_overview": {name: name for name in ("n_rows", "n_accounts")},
        "amount_percentiles": {
            name: name for name in ("mean_amount", "p50", "p90", "p99", "max_amount")
        },
        "amount_outliers": {"outliers": "outliers"},
        "status_summary": {
            status.lower(): f"IF(validation_status = '{status}', n, NULL)"
            for status in ("APPROVED", "REJECTED", "REVIEW")
        },
        "detection_metrics": {
            f"{definition}_{measure}": f"IF(definition = '{definition}', {measure}, NULL)"
            for definition in effectiveness.POSITIVE_STATUSES
            for measure in ("precision", "recall", "f1")
        },
        "fraud_rate_by_status": {"base_pct": "base_pct"},
    }
    metric_dfs = []
    for table, metrics in metrics_by_table.items():
        stack_args = ", ".join(
            f"'{name}', double(max({sql}))" for name, sql in metrics.items()
        )
        stack_expr = f"stack({len(metrics)}, {stack_args}) AS (metric, figure)"
        metric_dfs.append(published[table].selectExpr(stack_expr))
    return reduce(DataFrame.union, metric_dfs)


def publish_rate_pivot(results: DataFrame, output: str) -> DataFrame:
    """Write the rejection rate pivot table and return its rows as arrays of cells."""
    rates = materialize(reports.compute_rejection_rates(results))
    save_table(reports.rejection_rate_pivot(rates), output)
    return reports.pivot_rejection_rates(rates)


def publish_review_queue(results: DataFrame, output: str) -> DataFrame:
    """Write REVIEW rows with their violations, partitioned by date, and return daily counts."""
    queue = repartition_for_write(monitoring.get_review_queue(results), "tx_date")
    return monitoring.summarize_review_queue_by_day(
        save_table(queue, output, partition_by="tx_date")
    )


def publish_restatements(
    transactions: DataFrame, output: str, policy: Policy = SHIPPED
) -> DataFrame:
    """Write the rows whose status was changed by a later delivery; return counts per delivery."""
    restatements = materialize(find_restatements(transactions, policy))
    save_table(restatements.where("first_status != final_status"), output)
    return count_restatements_by_delivery(transactions, restatements)


def run_end_to_end(
    spark: SparkSession,
    source: str,
    output: str,
    policy_file: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Validate CSV input and write ``results``, ``reports`` and ``summary`` under ``output``.

    The reports read the results CSV only after it is fully written. Returns the summary: total
    records, records per status, violations per rule and rows per report.
    """
    run = validate_csv_files(spark, source, f"{output}/results", policy_file, columns)
    # The reports make several passes, so materialize their columns to parse the CSV only once.
    results = materialize(register_results_view(run.results).select(*_REPORTED_COLUMNS))
    published = _write_reports(results, f"{output}/reports")

    sections = {
        "total": {"records": run.total},
        "status": run.statuses,
        "rule": run.violations,
    }
    stack_rows = [
        f"'{section}', {literal(item)}, {literal(n)}"
        for section, items in sections.items()
        for item, n in items.items()
    ]
    stack_rows += [
        f"'report', '{name}', count_if(report = '{name}')" for name in _DIGEST_COLUMNS
    ]
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (section, item, n)"
    )
    return save_table(
        build_report_digest(published).selectExpr(stack_expr), f"{output}/summary"
    )


def _write_reports(
    history: DataFrame,
    output: str,
    weight: str = "1",
    week: Period | None = None,
    read_period: Callable[[Period], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Write the four reports from the results in ``history``; ``week`` defaults to its last week.

    ``history`` may also be the output of ``aggregate_outcomes``, weighted by ``weight``. In that
    case, the two time-windowed reports load their row-level results through ``read_period``.
    """
    week = week or Period.up_to_latest(history)
    last_day = week.last(ONE_DAY)
    week_df, day_df = (
        map(read_period, (week, last_day)) if read_period else (history, history)
    )
    return _write_tables_concurrently(
        history.sparkSession,
        output,
        top_rejected_accounts=lambda: reports.top_rejected_accounts(week_df, week),
        rejection_rate_long=lambda: reports.compute_rejection_rates(history, weight),
        top_rule_by_country=lambda: reports.top_rule_by_country(history, weight),
        review_burst_alert=lambda: reports.review_burst_alert(day_df, last_day),
    )


def _refresh_daily_counts(results: DailyTable, path: str) -> DailyTable:
    """Re-aggregate the partitions written since the last refresh and return the counts table."""
    counts = DailyTable(results.spark, path, "day")
    versions = results.times_written()
    counted_versions = counts.notes.get("written", {})
    if stale_days := [
        day for day in versions if versions[day] != counted_versions.get(day)
    ]:
        changed_df = extend(results.read(stale_days), day=results.day)
        counts.replace(reports.aggregate_outcomes(changed_df, "day"), written=versions)
    return counts


def _write_tables_concurrently(
    spark: SparkSession, output: str, /, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to keep the cluster busy during their final stages."""

    def write(name: str) -> DataFrame:
        return save_table(builders[name](), f"{output}/{name}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write), name)
            for name in builders
        }
        return {name: future.result() for name, future in futures.items()}
