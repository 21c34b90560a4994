"""Read the bank's Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.schema import FIELD_TYPES

_TYPED_FIELDS = ", ".join(
    f"{name} {spark_type}" for name, spark_type in FIELD_TYPES.items()
)
_TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELD_TYPES)

SCHEMAS = {
    "bank_transactions": f"ingest_seq bigint, {_TYPED_FIELDS}, load_date date",
    "raw_transactions": f"ingest_seq bigint, {_TEXT_FIELDS}, memo string",
    "csv_files": "file_id bigint, file_name string, delivered_at timestamp, content string",
    "validation_requests": (
        "request_id bigint, received_at timestamp, body string, daily_accumulated_usd double"
    ),
    "supplied_totals": "transaction_id string, daily_accumulated_usd double, supplied_at timestamp",
    "review_decisions": (
        "decision_id bigint, ingest_seq bigint, decided_at timestamp, outcome string"
    ),
    "exchange_rates": "rate_id bigint, currency string, rate_date date, usd_per_unit double",
    "rule_policies": """
        policy_id bigint, environment string, effective_from timestamp,
        disabled_rules array<string>, daily_limit_usd double, max_daily_tx bigint,
        new_account_max_age_days bigint, allowed_currencies array<string>,
        high_risk_countries array<string>, debit_types array<string>, start_hour_utc bigint,
        end_hour_utc bigint, amount_threshold_usd double, required_fields array<string>,
        valid_transaction_types array<string>
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
