"""Batch validation jobs that read the input, write the results and summarize the run."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgersieve.functions.sql import literal, named
from ledgersieve.operators import requests as online
from ledgersieve.operators.effectiveness import is_rule_reported
from ledgersieve.operators.rules import build_rules
from ledgersieve.operators.validation import validate
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import STATUSES
from ledgersieve.sources import results as saved
from ledgersieve.sources.csv_files import RECORD_ORDER, read_csv_files
from ledgersieve.sources.json_requests import (
    decode_bodies,
    deduplicate_requests,
    read_json_files,
)
from ledgersieve.sources.policies import load_policy
from ledgersieve.storage import require_output_outside_source, save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationRun:
    """The results of a completed validation run, read back from storage, with summary counts."""

    results: DataFrame
    total: int
    statuses: dict[str, int]
    violations: dict[str, int]
    seconds: float

    def __str__(self) -> str:
        counts = ", ".join(
            f"{name} {n}" for name, n in (self.statuses | self.violations).items()
        )
        return f"{self.total} transactions in {self.seconds:.2f} s: {counts}"


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined records, with counts of records read and quarantined per source."""

    records: DataFrame
    counts: dict[str, dict[str, int]]


def validate_table(
    transactions: DataFrame,
    output: str,
    policy: Policy = SHIPPED,
    order: Sequence[str] | None = None,
) -> ValidationRun:
    """Validate a table and write the results as Parquet, overwriting any existing output."""
    start_time = time.perf_counter()
    results = validate(transactions, policy, order=order)
    return _save_results(results, saved.write_results_table, output, policy, start_time)


def validate_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    policy_file: str | None = None,
    columns: Sequence[str] | None = None,
    missing: Sequence[str] = (),
    *,
    multiline: bool = True,
    added_rules: Callable[[Policy], Policy] = lambda policy: policy,
) -> ValidationRun:
    """Validate a CSV file or directory as a single dataset and write the results as CSV.

    Daily totals accumulate across files. A record with too many fields gets the status ERROR; bad
    records never fail the job. The policy comes from ``load_policy``, and ``added_rules`` may
    extend it. See ``read_csv_files`` for ``columns``, ``missing`` and ``multiline``.
    """
    start_time = time.perf_counter()
    require_output_outside_source(spark, output, source)
    policy = added_rules(load_policy(policy_file))
    records = read_csv_files(spark, source, columns, missing, multiline=multiline)
    results = validate(
        records.drop("record_text"), policy, order=RECORD_ORDER, unreadable="malformed"
    )
    output_df = results.drop("file_path", "malformed")
    return _save_results(output_df, saved.write_results_csv, output, policy, start_time)


def process_request_log(
    log: DataFrame, output: str, policy_file: str | None = None
) -> DataFrame:
    """Deduplicate a request log, then write and return one JSON result document per request."""
    responses = online.build_responses(
        deduplicate_requests(log), load_policy(policy_file)
    )
    return saved.write_documents(responses, output)


def process_json_files(
    spark: SparkSession,
    source: str,
    output: str,
    policy_file: str | None = None,
    *,
    lines: bool = False,
    day_total: float | None = None,
) -> DataFrame:
    """Write one JSON result document per input file, or per line if ``lines`` is set.

    ``day_total`` is a caller-supplied total for the daily limit check, meant for a single request.
    """
    require_output_outside_source(spark, output, source)
    total_columns = named(daily_accumulated_usd=f"double({literal(day_total)})")
    requests = read_json_files(spark, source, lines=lines)
    source_columns = requests.drop("body").columns
    policy = load_policy(policy_file)
    responses = online.build_responses(
        requests.select("*", *total_columns), policy, keep=source_columns
    )
    return saved.write_documents(responses, output)


def quarantine_bad_records(
    records: DataFrame, request_log: DataFrame, output: str
) -> QuarantineResult:
    """Quarantine CSV records and JSON bodies that cannot be parsed, keeping their raw text.

    Duplicate requests all count as read but are quarantined once, so only bad records are shuffled.
    """
    bad_csv = online.get_malformed_records(records)
    bad_json = online.get_undecodable_requests(
        decode_bodies(request_log, fields=[])
    ).distinct()
    table = save_table(bad_csv.union(bad_json), output)
    read_counts = {"csv": records.count(), "json": request_log.count()}
    bad_counts = dict(table.groupBy("source").count().collect())
    counts = {
        name: {"read": n, "set_aside": bad_counts.get(name, 0)}
        for name, n in read_counts.items()
    }
    for source, stats in counts.items():
        logger.info(
            "%s: %d read, %d set aside", source, stats["read"], stats["set_aside"]
        )
    return QuarantineResult(table, counts)


def _save_results(
    results: DataFrame,
    write_fn: Callable[[DataFrame, str], DataFrame],
    output: str,
    policy: Policy,
    start_time: float,
) -> ValidationRun:
    """Write the results, collecting summary counts as observed metrics to avoid a second pass."""
    rule_ids = [rule.rule_id for rule in build_rules(policy)]
    count_exprs = {
        "total": "count(*)",
        **{status: f"count_if(validation_status = '{status}')" for status in STATUSES},
        **{
            rule_id: f"count_if({is_rule_reported(literal(rule_id))})"
            for rule_id in rule_ids
        },
    }
    observation = Observation()
    saved_results = write_fn(
        results.observe(observation, *named(**count_exprs)), output
    )
    counts = observation.get
    run = ValidationRun(
        saved_results,
        counts["total"],
        {status: counts[status] for status in STATUSES},
        {rule_id: counts[rule_id] for rule_id in rule_ids},
        time.perf_counter() - start_time,
    )
    logger.info("%s", run)
    return run
