"""DuckDB reference SQL for the compliance reports, alerts and review queues."""

from ledgersieve.plans.inputs_sql import FINITE_AMOUNT, WITH_RESULTS, WITH_TOTALS, strip

_LATEST = "(SELECT max(v_time) FROM typed)"

REVIEW_FIGURES = f"""count(*) AS review_tx_24h,
    min("timestamp") AS first_review,
    max("timestamp") AS last_review,
    round(sum({FINITE_AMOUNT}), 2)::DOUBLE AS total_amount_usd"""

TRAILING_PERIOD = f"""{WITH_RESULTS}
SELECT ingest_seq, account_id, "timestamp", {_LATEST} AT TIME ZONE 'UTC' AS anchor,
    v_time >= {_LATEST} - INTERVAL 24 HOURS AS in_last_24h, validation_status
FROM results WHERE v_time >= {_LATEST} - INTERVAL 168 HOURS
"""

TOP_REJECTED_ACCOUNTS = f"""{WITH_RESULTS}, accounts AS (
    SELECT account_id, count(*) AS rejected_tx, sum({FINITE_AMOUNT}) AS total,
        count({FINITE_AMOUNT}) AS amounts
    FROM results
    WHERE validation_status = 'REJECTED' AND v_time >= {_LATEST} - INTERVAL 168 HOURS
    GROUP BY ALL
)
SELECT account_id, rejected_tx, round(total, 2)::DOUBLE AS total_rejected_usd,
    sign(total) * (((abs(total) * 1000000)::HUGEINT // amounts + 5000) // 10000)::DOUBLE / 100
        AS avg_rejected_usd
FROM accounts ORDER BY total_rejected_usd DESC NULLS LAST, account_id NULLS LAST LIMIT 10
"""

REJECTION_RATE_LONG = f"""{WITH_RESULTS}
SELECT transaction_type,
    coalesce(results.merchant_category, '(sin categoria)') AS merchant_category,
    count(*) AS total_tx,
    ((2000 * count_if(validation_status = 'REJECTED') + count(*)) // (2 * count(*)))::DOUBLE / 10
        AS rejection_rate_pct
FROM results GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 4 DESC, 2
"""

REJECTION_RATE_PIVOT = f"""WITH rates AS ({REJECTION_RATE_LONG})
SELECT transaction_type,
    list(struct_pack(merchant_category, rejection_rate_pct) ORDER BY merchant_category) AS cells
FROM (
    SELECT transaction_type, merchant_category, max(rejection_rate_pct) AS rejection_rate_pct
    FROM (
        SELECT transaction_type, merchant_category, rejection_rate_pct FROM rates
        UNION ALL
        SELECT transaction_type, unnest((SELECT list(DISTINCT merchant_category) FROM rates)), NULL
        FROM rates
    )
    GROUP BY ALL
)
GROUP BY ALL ORDER BY 1 NULLS LAST
"""

TOP_RULE_BY_COUNTRY = f"""{WITH_RESULTS}
SELECT country_code, rule_id AS most_frequent_rule, count(*) AS violations
FROM results JOIN rules ON list_contains(reported, rule_id)
WHERE country_code IS NOT NULL
GROUP BY 1, 2
QUALIFY violations = max(violations) OVER (PARTITION BY country_code)
ORDER BY 1, 2
"""

REVIEW_BURST_ALERT = f"""{WITH_RESULTS}
SELECT account_id, {REVIEW_FIGURES}
FROM results WHERE validation_status = 'REVIEW' AND v_time >= {_LATEST} - INTERVAL 24 HOURS
GROUP BY ALL HAVING review_tx_24h > 3
ORDER BY 2 DESC, 5 DESC NULLS LAST, 1
"""

REVIEW_BURST_HISTORY = f"""{WITH_RESULTS}, loads AS (
    SELECT account_id, "timestamp",
        count(*) OVER (PARTITION BY account_id ORDER BY v_time RANGE INTERVAL 1 DAY PRECEDING) AS n
    FROM results WHERE validation_status = 'REVIEW'
)
SELECT account_id, count(*) AS reviews, max(n) AS peak_24h,
    first("timestamp" ORDER BY n DESC, "timestamp") AS peak_at,
    count(*) FILTER (n > 3) AS alert_rows, min("timestamp") FILTER (n > 3) AS first_alert_at
FROM loads GROUP BY ALL
"""

REVIEW_QUEUE_DAILY = f"""{WITH_RESULTS}
SELECT tx_date, count(*) AS cases,
    count(*) FILTER (reported = ['RG-005']) AS country_only,
    count(*) FILTER (reported = ['RG-007']) AS hour_only,
    count(*) FILTER (violation_count = 2) AS both_rules,
    count(DISTINCT account_id) AS accounts,
    coalesce(sum({FINITE_AMOUNT}), 0)::DOUBLE AS total_amount
FROM results WHERE validation_status = 'REVIEW' GROUP BY ALL
"""

FINAL_DECISIONS = f"""(
    SELECT DISTINCT ingest_seq, decision_id, decided_at, upper({strip("outcome")}) AS verdict
    FROM review_decisions WHERE decided_at IS NOT NULL AND verdict IN ('RELEASED', 'DECLINED')
)"""

REVIEW_QUEUE_AGEING = f"""{WITH_RESULTS}, cases AS (
    SELECT tx_date, min(decided_at) IS NULL AS is_open,
        greatest(
            (SELECT max("timestamp") FROM typed), (SELECT max(decided_at) FROM review_decisions)
        ) AS latest,
        min(decided_at) AS decided, any_value("timestamp") AS opened
    FROM results LEFT JOIN {FINAL_DECISIONS} USING (ingest_seq)
    WHERE validation_status = 'REVIEW' GROUP BY ingest_seq, tx_date
), waits AS (
    SELECT *, greatest(epoch_us(coalesce(decided, latest)) - epoch_us(opened), 0) / 3.6e9 AS hours
    FROM cases
)
SELECT tx_date, count(*) AS cases, count(*) FILTER (is_open) AS still_open,
    count(*) FILTER (NOT is_open AND hours > 24) AS decided_late,
    count(*) FILTER (is_open AND hours > 24) AS open_overdue,
    count(*) FILTER (hours > 24) / count(*) AS missed_rate,
    quantile_cont(hours, 0.5) FILTER (NOT is_open) AS p50_wait_hours,
    quantile_cont(hours, 0.9) FILTER (NOT is_open) AS p90_wait_hours,
    max(hours) FILTER (is_open) AS oldest_open_hours, max(latest) AS as_of
FROM waits GROUP BY tx_date
"""

DAILY_LIMIT_BREACHES = f"""{WITH_TOTALS}
SELECT account_id, tx_date, max(t.day_total) AS day_total, count(*) AS n_tx,
    first(ingest_seq ORDER BY v_time, ingest_seq) FILTER (t.day_total > 50000) AS crossing_seq,
    min("timestamp") FILTER (t.day_total > 50000) AS crossing_at,
    count(*) FILTER (t.day_total > 50000) AS rows_over,
    count(DISTINCT v_currency) AS currencies
FROM totals AS t WHERE tx_date IS NOT NULL GROUP BY 1, 2 HAVING max(t.day_total) > 50000
"""

DAILY_STATUS_MONITOR = f"""{WITH_RESULTS}, days AS (
    SELECT tx_date, count(*) AS n,
        count(*) FILTER (validation_status = 'APPROVED') AS approved,
        count(*) FILTER (validation_status = 'REVIEW') AS review,
        count(*) FILTER (validation_status = 'REJECTED') AS rejected
    FROM results WHERE tx_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.rejected / d.n AS rejection_rate, sum(w.rejected) / sum(w.n) AS baseline_rate,
    coalesce(20 * d.rejected * sum(w.n) > d.n * (20 * sum(w.rejected) + sum(w.n)), false) AS alert
FROM days AS d LEFT JOIN days AS w ON d.tx_date - w.tx_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4, 5
"""

KYC_PRIORITY_ACCOUNTS = f"""{WITH_RESULTS}, accounts AS (
    SELECT account_id, count(*) AS n_tx,
        count(*) FILTER (list_contains(hits, 'RG-003')) AS busy_tx,
        count(*) FILTER (list_contains(hits, 'RG-005')) AS risky_country_tx,
        count(*) FILTER (list_contains(hits, 'RG-004')) AS unapproved_currency_tx,
        min("timestamp") FILTER (list_contains(hits, 'RG-003')) AS first_busy_at
    FROM results WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, rank() OVER (ORDER BY risky_country_tx DESC, busy_tx DESC) AS priority,
    * EXCLUDE (account_id)
FROM accounts WHERE busy_tx > 0
"""

PUBLISH_REPORTS = f"""
SELECT 'top_rejected_accounts' AS report, account_id AS subject, NULL::VARCHAR AS detail,
    rejected_tx AS n, total_rejected_usd AS figure
FROM ({TOP_REJECTED_ACCOUNTS})
UNION ALL SELECT 'rejection_rate_long', * FROM ({REJECTION_RATE_LONG})
UNION ALL SELECT 'top_rule_by_country', *, NULL FROM ({TOP_RULE_BY_COUNTRY})
UNION ALL SELECT 'review_burst_alert', account_id, NULL, review_tx_24h, total_amount_usd
FROM ({REVIEW_BURST_ALERT})
"""
