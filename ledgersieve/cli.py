"""Command-line interface with one subcommand per job, each taking input and output paths."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.fraud.model import Scorecard
from ledgersieve.jobs import batch, publish, upkeep
from ledgersieve.plans.catalog import QUERIES
from ledgersieve.session import get_session
from ledgersieve.sizing import stage_for_reuse
from ledgersieve.sources import results as saved
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.policies import (
    POLICY_VARIABLE,
    get_latest_version,
    load_policy,
)
from ledgersieve.sources.tables import SCHEMAS
from ledgersieve.storage import save_table
from ledgersieve.streaming import (
    accounts,
    alerts,
    batches,
    daily_limit,
    drop_folder,
    requests,
)
from ledgersieve.streaming.online_service import start_service
from ledgersieve.streaming.review_cases import start_review_cases

_RESULTS_SCHEMA = (
    f"{SCHEMAS['bank_transactions']}, validation_status string, violated_rules string"
)

# Streaming jobs on Parquet input: name -> (input schema, start function, applies a policy).
_STREAMS = {
    "answers": (SCHEMAS["validation_requests"], requests.start_answering, True),
    "service": (SCHEMAS["validation_requests"], start_service, True),
    "health": (SCHEMAS["validation_requests"], requests.start_health_metrics, True),
    "daily-limit": (SCHEMAS["bank_transactions"], daily_limit.start_daily_limit, True),
    "day-totals": (SCHEMAS["bank_transactions"], daily_limit.start_day_totals, False),
    "review-alerts": (_RESULTS_SCHEMA, alerts.start_review_alerts, False),
    "top-rejected": (_RESULTS_SCHEMA, accounts.start_top_rejected, False),
    "risk-profiles": (_RESULTS_SCHEMA, accounts.start_risk_profiles, False),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgersieve").setLevel(logging.INFO)
    args.run(get_session(f"ledgersieve {args.command}"), args)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate CSV files, or a Parquet table, and save the results in the same format."""
    add_rules = resolve_name(args.rules) if args.rules else lambda policy: policy
    if args.format == "csv":
        read_options = {"missing": args.missing, "multiline": not args.single_line}
        batch.validate_csv_files(
            spark,
            args.input,
            args.output,
            args.policy,
            added_rules=add_rules,
            **read_options,
        )
    else:
        df = spark.read.parquet(args.input)
        batch.validate_table(
            df, args.output, add_rules(load_policy(args.policy)), args.order
        )


def _process_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a result document for each JSON file or JSON Lines record."""
    batch.process_json_files(
        spark,
        args.input,
        args.output,
        args.policy,
        lines=args.lines,
        day_total=args.day_total,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the compliance reports from saved results."""
    publish.publish_reports(_read_saved_results(spark, args), args.output)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the analysis tables from saved results, and show their key metrics."""
    results = saved.parse_results(_read_saved_results(spark, args))
    tables = publish.publish_analysis(
        results, results, args.output, load_policy(args.policy)
    )
    publish.get_key_metrics(tables).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process CSV files into results, reports and a summary, and show the summary."""
    publish.run_end_to_end(spark, args.input, args.output, args.policy).show(
        truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and save its result as Parquet."""
    save_table(QUERIES[args.name](spark, args.input), args.output)


def _ingest_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new deliveries from a Parquet table into a stored results table."""
    upkeep.apply_deliveries(
        spark.read.parquet(args.input), args.output, load_policy(args.policy)
    )


def _publish_edition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new deliveries from a Parquet table, and publish that edition of the reports."""
    publish.publish_edition(
        spark.read.parquet(args.input), args.output, load_policy(args.policy)
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert saved Parquet results, keeping the latest row per transaction id."""
    upkeep.upsert_latest(saved.read_results_table(spark, args.input), args.output)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revalidate a stored results table against the latest version in a Parquet policy table."""
    if version := get_latest_version(spark.read.parquet(args.input), args.environment):
        upkeep.backfill(spark, args.output, version)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a fraud scorecard on a Parquet table, and save it to a new folder."""
    Scorecard.train(spark.read.parquet(args.input)).save(spark, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a fraud score to each row of a Parquet table, and save the result."""
    save_table(
        Scorecard.load(spark, args.model).score(spark.read.parquet(args.input)),
        args.output,
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each new CSV file in a drop folder."""
    start = (
        drop_folder.start_folder_results
        if args.one_table
        else drop_folder.start_watching
    )
    policy = load_policy(args.policy)
    start(
        spark, args.input, args.output, policy, args.every, args.archive
    ).awaitTermination()


def _run_review_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the review queue on Parquet results and decisions streamed from two folders."""
    results = batches.create_file_stream_reader(
        spark, _RESULTS_SCHEMA, args.archive
    ).parquet(args.input)
    reader = batches.create_file_stream_reader(
        spark, SCHEMAS["review_decisions"], args.archive
    )
    decisions = reader.parquet(args.decisions)
    start_review_cases(results, decisions, args.output, args.every).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that appear in a folder."""
    schema, start, applies_policy = _STREAMS[args.job]
    source = batches.create_file_stream_reader(spark, schema, args.archive).parquet(
        args.input
    )
    options = {"policy": load_policy(args.policy)} if applies_policy else {}
    start(source, args.output, every=args.every, **options).awaitTermination()


def _read_saved_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if (daily_table := DailyTable(spark, args.input)).exists:
        return daily_table.read()
    if args.format == "parquet":
        return saved.read_results_table(spark, args.input)
    raw_df = saved.read_results_csv(spark, args.input)
    return stage_for_reuse(saved.parse_results(raw_df).drop("violations"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, policy: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input")
        command.add_argument("output")
        if policy:
            command.add_argument(
                "--policy", help=f"a YAML file; by default ${POLICY_VARIABLE}"
            )
        command.set_defaults(run=handler)
        return command

    validate = add_command("validate", _validate, policy=True)
    validate.add_argument(
        "--order", nargs="+", help="unique Parquet columns that settle ties"
    )
    validate.add_argument(
        "--missing", nargs="+", default=[], help="CSV cells that mean no value"
    )
    validate.add_argument(
        "--single-line", action="store_true", help="no CSV cell spans lines"
    )
    validate.add_argument(
        "--rules", help="module:function that adds your own rules to a policy"
    )
    for command in (
        validate,
        add_command("report", _report),
        add_command("analyze", _analyze, policy=True),
    ):
        command.add_argument("--format", choices=("csv", "parquet"), default="csv")

    answer = add_command("answer", _process_requests, policy=True)
    answer.add_argument("--lines", action="store_true", help="each line is a request")
    answer.add_argument(
        "--day-total", type=float, help="the day's total, the request included"
    )

    add_command("run", _run, policy=True)
    add_command("query", _query).add_argument(
        "--name", choices=QUERIES, metavar="NAME", required=True
    )
    add_command("deliver", _ingest_deliveries, policy=True)
    add_command("edition", _publish_edition, policy=True)
    add_command("upsert", _upsert)
    add_command("backfill", _backfill).add_argument(
        "--environment", default="production"
    )
    add_command("train", _train)
    add_command("score", _score).add_argument(
        "--model", required=True, help="a saved scorecard"
    )

    stream = add_command("stream", _stream, policy=True)
    stream.add_argument("--job", choices=_STREAMS, required=True)
    watch = add_command("watch", _watch, policy=True)
    watch.add_argument(
        "--one-table", action="store_true", help="let day totals cross files"
    )
    cases = add_command("cases", _run_review_queue)
    cases.add_argument(
        "--decisions", required=True, help="the folder of the reviewers' log"
    )
    for command in (stream, watch, cases):
        command.add_argument("--archive", help="a folder to which processed files move")
        command.add_argument(
            "--every", help="such as '1 minute'; else stop when input runs out"
        )
    return parser
