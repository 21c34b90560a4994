"""Column names and types shared by every job."""

# Transaction fields and their Spark types, in column order.
FIELD_TYPES = {
    "transaction_id": "string",
    "account_id": "string",
    "amount": "double",
    "currency": "string",
    "transaction_type": "string",
    "timestamp": "timestamp",
    "country_code": "string",
    "merchant_category": "string",
    "account_age_days": "bigint",
    "daily_tx_count": "bigint",
    "is_flagged": "boolean",
    "balance_before": "double",
}
FIELDS = tuple(FIELD_TYPES)

# Default key columns that identify a row and break ties between equal timestamps.
ARRIVAL_ORDER = ("ingest_seq",)

STATUSES = ("APPROVED", "REJECTED", "REVIEW", "ERROR")

VERDICT_COLUMNS = (
    "validation_status",
    "violated_rules",
    "violation_count",
    "rules_evaluated",
)

# Columns appended to the input columns in saved results.
RESULT_COLUMNS = (*VERDICT_COLUMNS, "violations_json", "processing_ms", "evaluated_at")

# Temporary prefix that keeps an input column ``violations`` from colliding with the result array.
RENAMED_INPUT_PREFIX = "__input_"

VIOLATIONS_TYPE = (
    "array<struct<rule_id:string,severity:string,message:string,field:string>>"
)
