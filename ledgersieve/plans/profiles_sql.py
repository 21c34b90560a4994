"""DuckDB reference SQL for the profiling queries."""

from ledgersieve.plans.inputs_sql import (
    FINITE_AMOUNT,
    POSITIVE_AMOUNT,
    REQUIRED_FIELDS,
    TYPED_FEED_CTE,
    WITH_HISTORY,
    WITH_RESULTS,
    half_even_percent,
    schema_problems_sql,
    strip,
    nan_to_null,
)
from ledgersieve.plans.screening_sql import FIELD_LIST
from ledgersieve.plans.tuning_sql import (
    DETECTION_METRICS,
    FRAUD_RATE_BY_STATUS,
    STATUS_SUMMARY,
)
from ledgersieve.schema import FIELD_TYPES

_WITH_AMOUNTS = "WITH amounts AS (FROM bank_transactions WHERE isfinite(amount))"
_QUARTILES = """quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
    round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence"""
_OUTLIERS = (
    "count(*) FILTER (amount NOT BETWEEN lower_fence AND upper_fence) AS outliers"
)

DATASET_OVERVIEW = """
SELECT count(*) AS n_rows, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
    count(DISTINCT account_id) AS n_accounts
FROM bank_transactions
"""


def _column_quality_sql(column: str, dtype: str) -> str:
    value = nan_to_null(column) if dtype == "double" else f'"{column}"'
    return f"""
        SELECT '{column}' AS column_name, '{dtype}' AS dtype, count(*) - count({value}) AS n_null,
            {half_even_percent("n_null", "count(*)")} AS null_pct,
            count(DISTINCT {value}) AS n_distinct
        FROM bank_transactions"""


COLUMN_QUALITY = " UNION ALL ".join(
    _column_quality_sql(*field) for field in FIELD_TYPES.items()
)

AMOUNT_PERCENTILES = f"""{_WITH_AMOUNTS}
SELECT count(*) AS n, avg(amount) AS mean_amount, quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount
FROM amounts
"""

AMOUNT_OUTLIERS = f"""{_WITH_AMOUNTS}, box AS (SELECT {_QUARTILES} FROM amounts)
SELECT box.*, {_OUTLIERS}, 100 * outliers / nullif(count(amount), 0) AS outlier_pct
FROM box LEFT JOIN amounts ON true GROUP BY 1, 2, 3, 4
"""

AMOUNT_HISTOGRAM = f"""{_WITH_AMOUNTS}, span AS (
    SELECT if(min(amount) = max(amount), 0.5, 0) AS margin, min(amount) - margin AS lo,
        max(amount) + margin AS hi
    FROM amounts HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 60 AS lower_edge,
        if(bin = 60, hi, lo + bin * (hi - lo) / 60) AS upper_edge
    FROM (SELECT *, unnest(range(1, 61)) AS bin FROM span)
)
SELECT bins.*, count(amount) AS n
FROM bins LEFT JOIN amounts ON amount >= lower_edge AND (amount < upper_edge OR bin = 60)
GROUP BY ALL
"""

AMOUNT_BOX_BY_TYPE = f"""{_WITH_AMOUNTS}, boxes AS (
    SELECT transaction_type, quantile_cont(amount, 0.5) AS median, {_QUARTILES}
    FROM amounts GROUP BY 1
)
SELECT transaction_type, count(*) AS n, q1, median, q3,
    least(q1, min(amount) FILTER (amount >= lower_fence)) AS whisker_lo,
    greatest(q3, max(amount) FILTER (amount <= upper_fence)) AS whisker_hi, {_OUTLIERS}
FROM boxes JOIN amounts USING (transaction_type) GROUP BY transaction_type, q1, median, q3
"""

HOURLY_VOLUME = f"""{WITH_HISTORY}
SELECT hour(v_time)::INT AS hour_utc, count(*) AS n
FROM typed WHERE v_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WEEKDAY_VOLUME = f"""{WITH_HISTORY}
SELECT dayname(DATE '2024-01-01' + range::INT) AS weekday, count(tx_date) AS total,
    count(DISTINCT tx_date) AS occurrences, total / nullif(occurrences, 0) AS avg_per_occurrence
FROM range(7) LEFT JOIN typed ON isodow(tx_date) = range + 1 GROUP BY range ORDER BY range
"""

ACCOUNT_RISK_PROFILE = f"""{WITH_RESULTS}
SELECT account_id, count(transaction_id) AS n_tx,
    coalesce(sum({FINITE_AMOUNT}), 0)::DOUBLE AS total_amount, avg({FINITE_AMOUNT}) AS avg_amount,
    count(*) FILTER (validation_status = 'REJECTED') AS rejected,
    count(*) FILTER (validation_status = 'REVIEW') AS in_review,
    count(*) FILTER (is_flagged) AS flagged, max(account_age_days) AS account_age,
    rejected / nullif(n_tx, 0) AS rejection_rate
FROM results WHERE account_id IS NOT NULL GROUP BY 1
"""

TOP_RISKY_ACCOUNTS = f"""
SELECT (row_number() OVER (ORDER BY rejection_rate DESC NULLS LAST, total_amount DESC, account_id))
    ::INT AS place, *
FROM ({ACCOUNT_RISK_PROFILE}) ORDER BY place LIMIT 10
"""

SCHEMA_PROBLEM_COUNTS = f"""WITH {TYPED_FEED_CTE}, checked AS (SELECT *, {schema_problems_sql()} FROM typed),
texts AS (
    SELECT field, text, count(*) AS n
    FROM (UNPIVOT checked ON {FIELD_LIST} INTO NAME field VALUE text)
    WHERE list_contains(invalid_fields, field) GROUP BY ALL
)
SELECT field,
    (SELECT count(*) FROM checked WHERE list_contains(missing_fields, f.field)) AS missing,
    coalesce(sum(n), 0)::BIGINT AS invalid, first(text ORDER BY n DESC, text) AS top_invalid_text,
    coalesce(max(n), 0) AS top_invalid_n
FROM (SELECT unnest({REQUIRED_FIELDS}) AS field) AS f LEFT JOIN texts USING (field) GROUP BY 1
"""

REPEATED_TRANSACTIONS = f"""{WITH_RESULTS}
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT row({FIELD_LIST})) AS versions,
    min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq,
    arg_min(validation_status, ingest_seq) AS first_status,
    arg_max(validation_status, ingest_seq) AS last_status,
    list_sum(list({POSITIVE_AMOUNT} ORDER BY ingest_seq)[2:])::DOUBLE AS repeated_amount
FROM results WHERE {strip("transaction_id")} IS NOT NULL GROUP BY 1 HAVING deliveries > 1
"""

DAILY_COUNT_RECONCILIATION = f"""{WITH_HISTORY}
SELECT account_id, tx_date,
    count(DISTINCT transaction_id) + count(*) - count(transaction_id) AS observed_tx,
    max(daily_tx_count) AS supplied_tx,
    observed_tx > 20 AND count(*) FILTER (account_age_days < 30) > 0
        AND coalesce(supplied_tx, 0) <= 20 AS missed_frequency_rule
FROM typed WHERE account_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY 1, 2 HAVING supplied_tx IS DISTINCT FROM observed_tx
"""

PUBLISH_ANALYSIS = f"""
FROM (
    SELECT COLUMNS('^(n_rows|n_accounts|mean_amount|p50|p90|p99|max_amount|outliers)$')::DOUBLE
    FROM ({DATASET_OVERVIEW}) POSITIONAL JOIN ({AMOUNT_PERCENTILES})
        POSITIONAL JOIN ({AMOUNT_OUTLIERS})
) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT lower(validation_status), n FROM ({STATUS_SUMMARY}) WHERE validation_status != 'ERROR'
UNION ALL
SELECT definition || unnest(['_precision', '_recall', '_f1']), unnest(["precision", recall, f1])
FROM ({DETECTION_METRICS})
UNION ALL
SELECT 'base_pct', max(base_pct) FROM ({FRAUD_RATE_BY_STATUS})
"""
