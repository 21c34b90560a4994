"""DuckDB reference SQL for the raw feed queries."""

from collections.abc import Callable

from ledgersieve.plans.inputs_sql import TYPED_FEED_CTE, strip
from ledgersieve.plans.screening_sql import FIELD_LIST, VERDICT, feed_with_reasons


def _null_if_empty(column: str) -> str:
    return f"nullif({column}, '')"


def _typed_fields(clean_string: Callable[[str], str]) -> str:
    return f"""
        {clean_string("transaction_id")} AS transaction_id,
        {clean_string("account_id")} AS account_id,
        v_amount AS amount,
        {clean_string("currency")} AS currency,
        {clean_string("transaction_type")} AS transaction_type,
        v_time AT TIME ZONE 'UTC' AS "timestamp",
        {clean_string("country_code")} AS country_code,
        {clean_string("merchant_category")} AS merchant_category,
        v_age AS account_age_days,
        v_count AS daily_tx_count,
        v_label AS is_flagged,
        v_balance AS balance_before"""


NORMALIZE_TRANSACTIONS = (
    f"WITH {TYPED_FEED_CTE} SELECT ingest_seq, {_typed_fields(strip)} FROM typed"
)

_CSV_SELECT_LIST = ", ".join(
    f"{_null_if_empty(name)} AS {name}" for name in [*FIELD_LIST.split(","), "memo"]
)

WRITE_RESULTS_CSV = f"""{feed_with_reasons("day_total")}
SELECT ingest_seq, {_CSV_SELECT_LIST}, validation_status, nullif(violated_rules, '') AS violated_rules,
    violation_count, to_json(violations)::VARCHAR AS violations_json, rules_evaluated
FROM results
"""

SCAN_RESULTS = f"""{feed_with_reasons("day_total")}
SELECT ingest_seq, {_typed_fields(_null_if_empty)}, {VERDICT}, violations FROM results
"""
