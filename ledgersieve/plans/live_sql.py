"""DuckDB reference SQL for the final output of the incremental and streaming jobs."""

from ledgersieve.plans.inputs_sql import (
    WITH_HISTORY,
    WITH_RESULTS,
    WITH_TOTALS,
    to_finite_decimal,
    judged,
    running_total_sql,
    strip,
)
from ledgersieve.plans.profiles_sql import ACCOUNT_RISK_PROFILE
from ledgersieve.plans.reporting_sql import (
    FINAL_DECISIONS,
    REVIEW_FIGURES,
    TOP_REJECTED_ACCOUNTS,
)
from ledgersieve.plans.screening_sql import LATEST_POLICY_RESULTS, VERDICT

INCREMENTAL_VALIDATION = f"""{WITH_RESULTS}
SELECT ingest_seq, tx_date, day_total AS daily_accumulated_usd, validation_status, violated_rules
FROM results
"""

UPSERT_LATEST_RESULTS = f"""{WITH_RESULTS}
SELECT transaction_id, ingest_seq, account_id, amount, is_flagged, validation_status,
    violated_rules,
    min(ingest_seq) OVER same_id AS first_ingest_seq, count(*) OVER same_id AS deliveries
FROM results WHERE {strip("transaction_id")} IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY ingest_seq = max(ingest_seq) OVER same_id
"""

BACKFILL_POLICY_CHANGE = f"""{WITH_RESULTS},
revised AS (FROM {LATEST_POLICY_RESULTS} WHERE "timestamp" >= effective_from)
SELECT ingest_seq, revised.policy_id, results.validation_status AS previous_status,
    coalesce(revised.validation_status, results.validation_status) AS validation_status,
    coalesce(revised.violated_rules, results.violated_rules) AS violated_rules
FROM results LEFT JOIN revised USING (ingest_seq)
"""

LATE_ROW_RESTATEMENTS = f"""{WITH_RESULTS}, visible AS (
    SELECT r.ingest_seq,
        if(bool_or(isinf(e.contribution)), 'inf'::DOUBLE, sum({to_finite_decimal("e.contribution")})::DOUBLE)
            AS first_total
    FROM typed AS r
    JOIN typed AS e ON e.account_id IS NOT DISTINCT FROM r.account_id AND e.tx_date = r.tx_date
    WHERE e.load_date <= r.load_date AND (e.v_time, e.ingest_seq) <= (r.v_time, r.ingest_seq)
    GROUP BY 1
), at_first AS (
    SELECT ingest_seq, first_total, validation_status AS first_status
    FROM {judged("typed JOIN visible USING (ingest_seq)", "first_total")}
)
SELECT load_date, count(*) AS n, count(*) FILTER (tx_date < load_date) AS late_rows,
    count(*) FILTER (first_total != day_total) AS totals_revised,
    count(*) FILTER (first_status != validation_status) AS statuses_revised
FROM results LEFT JOIN at_first USING (ingest_seq) GROUP BY 1
"""

STREAM_DAILY_LIMIT = f"""{WITH_HISTORY},
arrived AS (SELECT *, {running_total_sql("ingest_seq")} AS day_total FROM typed)
SELECT ingest_seq, day_total AS daily_accumulated_usd, {VERDICT} FROM {judged("arrived")}
"""

STREAM_ACCOUNT_DAY_TOTALS = f"""{WITH_TOTALS}
SELECT account_id, tx_date, count(*) AS n_tx, max(totals.day_total) AS day_total,
    max("timestamp") AS last_timestamp
FROM totals WHERE tx_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_REVIEW_ALERT = f"""{WITH_RESULTS}, windowed AS (
    SELECT *, date_trunc('hour', v_time) - to_hours(unnest(range(24))) AS opens
    FROM results WHERE validation_status = 'REVIEW'
)
SELECT opens AT TIME ZONE 'UTC' AS window_start,
    (opens + INTERVAL 24 HOURS) AT TIME ZONE 'UTC' AS window_end, account_id, {REVIEW_FIGURES}
FROM windowed GROUP BY opens, account_id HAVING review_tx_24h > 3
"""

STREAM_TOP_REJECTED_ACCOUNTS = f"""
SELECT *, (SELECT max("timestamp") FROM bank_transactions) AS anchor FROM ({TOP_REJECTED_ACCOUNTS})
"""

STREAM_ACCOUNT_RISK_PROFILE = ACCOUNT_RISK_PROFILE

STREAM_REVIEW_CASES = f"""{WITH_RESULTS}
SELECT ingest_seq, account_id, violated_rules, count(decision_id) AS decisions,
    max(d.decided_at) AS decided_at,
    CASE first(verdict ORDER BY d.decided_at DESC, decision_id DESC)
        WHEN 'RELEASED' THEN 'APPROVED' WHEN 'DECLINED' THEN 'REJECTED' ELSE 'REVIEW'
    END AS final_status,
    count(DISTINCT verdict) = 2 AS overturned
FROM results LEFT JOIN {FINAL_DECISIONS} AS d USING (ingest_seq)
WHERE validation_status = 'REVIEW' GROUP BY 1, 2, 3
"""
