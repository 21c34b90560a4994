"""Queries that ingest transactions and export results as CSV and JSON."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.sql import extend
from ledgersieve.jobs import batch, publish
from ledgersieve.operators.normalize import normalize
from ledgersieve.operators.validation import validate
from ledgersieve.plans.house_rules import with_python_rules
from ledgersieve.plans.inputs import (
    CSV_COLUMNS,
    delivery_folder,
    output,
    read_raw_feed,
    request_log,
)
from ledgersieve.schema import FIELDS, VERDICT_COLUMNS
from ledgersieve.sources import results as saved
from ledgersieve.sources.csv_files import read_csv_files
from ledgersieve.sources.json_requests import deduplicate_requests, parse_requests


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into typed transactions, replacing invalid values with null."""
    return normalize(read_raw_feed(spark, data_dir)).select("ingest_seq", *FIELDS)


def scan_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the delivered CSV files as strings with canonical column names."""
    records = read_csv_files(spark, delivery_folder(spark, data_dir), CSV_COLUMNS)
    return records.select("file_id", "record_no", *CSV_COLUMNS, "malformed")


def scan_transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged request into a typed transaction, listing any unparseable fields."""
    requests = parse_requests(deduplicate_requests(request_log(spark, data_dir)))
    return requests.select("request_id", "decodable", *FIELDS, "unusable_fields")


def contain_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the CSV records and JSON payloads that cannot be decoded."""
    records = read_csv_files(spark, delivery_folder(spark, data_dir), columns=[])
    requests = request_log(spark, data_dir)
    quarantine = batch.quarantine_bad_records(
        records, requests, output(spark, "quarantine")
    )
    return quarantine.records.drop("original_text", "file_path")


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered CSV files, write a results CSV and return its contents."""
    source = delivery_folder(spark, data_dir)
    target = output(spark, "results")
    run = batch.validate_csv_files(spark, source, target, columns=CSV_COLUMNS)
    cast_df = extend(
        run.results, file_id="bigint(file_id)", record_no="bigint(record_no)"
    )
    results = cast_df.fillna({"violated_rules": ""})
    return results.select("file_id", "record_no", *CSV_COLUMNS, *VERDICT_COLUMNS)


def contain_rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered CSV files with two extra Python rules that may raise exceptions."""
    source = delivery_folder(spark, data_dir)
    target = output(spark, "results")
    run = batch.validate_csv_files(spark, source, target, added_rules=with_python_rules)
    cast_df = extend(
        run.results, file_id="bigint(file_id)", record_no="bigint(record_no)"
    )
    result_columns = ("validation_status", "violations", "rules_evaluated")
    return saved.parse_results(cast_df).select("file_id", "record_no", *result_columns)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV ingestion to report publishing and return the run summary."""
    source = delivery_folder(spark, data_dir)
    target = output(spark, "run")
    return publish.run_end_to_end(spark, source, target, columns=CSV_COLUMNS)


def result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a JSON result document for each logged request."""
    documents = batch.process_request_log(
        request_log(spark, data_dir), output(spark, "documents")
    )
    return documents.drop("evaluated_at", "processing_ms")


def write_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed's validation results to CSV and read them back."""
    return _round_trip_results_csv(spark, data_dir).drop(
        "processing_ms", "evaluated_at"
    )


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a results CSV as the typed SQL table ``validation_results``."""
    results = saved.register_results_view(_round_trip_results_csv(spark, data_dir))
    return results.select("ingest_seq", *FIELDS, *VERDICT_COLUMNS, "violations")


def _round_trip_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    csv_df = saved.write_results_csv(
        validate(read_raw_feed(spark, data_dir)), output(spark, "results")
    )
    return extend(csv_df, ingest_seq="bigint(ingest_seq)")
