"""DuckDB SQL that defines the expected results of the rule tuning queries."""

from ledgersieve.plans.inputs_sql import (
    POSITIVE_AMOUNT,
    SHIPPED_POLICY,
    STORED_POLICY,
    WITH_HISTORY,
    WITH_RESULTS,
    to_finite_decimal,
    half_even_percent,
    judged,
    running_total_sql,
)

_IS_RULE_REPORTED = "list_contains(reported, rule_id)"
_RESULTS_WITHOUT_LIMIT = judged("totals", policy={"disabled_rules": "['RG-002']"})

STATUS_SUMMARY = f"""{WITH_RESULTS}
SELECT validation_status, count(ingest_seq) AS n, 100 * n / nullif(sum(n) OVER (), 0) AS pct,
    (sum(n) OVER ())::BIGINT AS total
FROM (SELECT unnest(['APPROVED', 'REJECTED', 'REVIEW', 'ERROR']) AS validation_status)
LEFT JOIN results USING (validation_status)
GROUP BY 1
"""

RULE_VIOLATION_COUNTS = f"""{WITH_RESULTS}
SELECT rule_id,
    ['CRITICA', 'ALTA', 'ALTA', 'CRITICA', 'MEDIA', 'CRITICA', 'BAJA', 'CRITICA'][rule_id[-1]::INT]
        AS severity,
    count(ingest_seq) AS violations
FROM rules LEFT JOIN results ON {_IS_RULE_REPORTED} GROUP BY 1
"""

_FLAGS = ", ".join(
    f"list_contains(reported, 'RG-00{i}') AS rg_00{i}" for i in range(1, 9)
)

RULE_FLAGS = f"{WITH_RESULTS} SELECT ingest_seq, transaction_id, {_FLAGS} FROM results"

_WITH_PAIRS = f"""{WITH_RESULTS}, pairs AS (
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b,
        list_contains(reported, a.rule_id) AS has_a, list_contains(reported, b.rule_id) AS has_b
    FROM rules AS a JOIN rules AS b ON true LEFT JOIN results ON true
)"""

RULE_CORRELATION = f"""{_WITH_PAIRS}
SELECT rule_a, rule_b, nullif(corr(has_a::INT, has_b::INT), 'nan') AS phi
FROM pairs GROUP BY ALL HAVING bool_or(has_a) AND bool_or(has_b)
"""

RULE_COOCCURRENCE = f"""{_WITH_PAIRS}
SELECT rule_a, rule_b, count(*) FILTER (has_a AND has_b) AS n_both, count(*) FILTER (has_a) AS n_a,
    100 * n_both / nullif(n_a, 0) AS pct_of_a
FROM pairs WHERE rule_a != rule_b GROUP BY 1, 2
"""

DETECTION_METRICS = f"""{WITH_RESULTS}, matrix AS (
    SELECT definition,
        count(*) FILTER (list_contains(positive, validation_status) AND is_flagged) AS tp,
        count(*) FILTER (list_contains(positive, validation_status) AND NOT is_flagged) AS fp,
        count(*) FILTER (is_flagged) - tp AS fn,
        count(*) FILTER (NOT is_flagged) - fp AS tn
    FROM (VALUES ('strict', ['REJECTED']), ('loose', ['REJECTED', 'REVIEW']))
        AS readings(definition, positive)
    LEFT JOIN results ON true
    GROUP BY 1
)
SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    if(tp = 0, 0, 2 / (1 / "precision" + 1 / recall)) AS f1
FROM matrix
"""

FRAUD_RATE_BY_STATUS = f"""{WITH_RESULTS}, statuses AS (
    SELECT validation_status, count(is_flagged) AS labelled, count(*) FILTER (is_flagged) AS flagged
    FROM results GROUP BY ALL
)
SELECT *, {half_even_percent("flagged", "labelled")} AS fraud_pct,
    {half_even_percent("sum(flagged) OVER ()", "sum(labelled) OVER ()")} AS base_pct
FROM statuses
"""

RULE_FRAUD_LIFT = f"""{WITH_RESULTS}
SELECT rule_id, count(*) AS n_tx, avg(is_flagged::INT) AS fraud_rate,
    avg(is_flagged::INT) / (SELECT nullif(avg(is_flagged::INT), 0) FROM results) AS lift
FROM results JOIN rules ON {_IS_RULE_REPORTED} WHERE is_flagged IS NOT NULL
GROUP BY 1 ORDER BY lift DESC, rule_id
"""

SHORT_CIRCUIT_BIAS = f"""{WITH_RESULTS}, counts AS (
    SELECT rule_id, count(ingest_seq) AS standalone, count(*) FILTER ({_IS_RULE_REPORTED}) AS reported
    FROM rules LEFT JOIN results ON list_contains(hits, rule_id) GROUP BY 1
)
SELECT *, standalone - reported AS hidden, 100 * hidden / nullif(standalone, 0) AS hidden_pct
FROM counts
"""

_WITH_BASELINE = f"""{WITH_RESULTS}, baseline AS (
    SELECT totals.*, validation_status AS baseline_status
    FROM totals JOIN results USING (ingest_seq)
)"""

RULE_ABLATION = f"""{_WITH_BASELINE}
SELECT rule_id AS disabled_rule,
    count(*) FILTER (validation_status = 'APPROVED') AS approved,
    count(*) FILTER (validation_status = 'REVIEW') AS review,
    count(*) FILTER (validation_status = 'REJECTED') AS rejected,
    count(*) FILTER (validation_status != baseline_status) AS changed
FROM rules
LEFT JOIN {judged("baseline, rules", policy={"disabled_rules": "[rule_id]"})} USING (rule_id)
GROUP BY 1
"""

RISK_COHORT_PROFILE = f"""{WITH_RESULTS}
SELECT list_contains(hits, 'RG-003') AS new_busy, list_contains(hits, 'RG-005') AS risky_country,
    list_contains(hits, 'RG-004') AS unapproved_currency, count(*) AS n_tx,
    count(DISTINCT account_id) AS accounts,
    count(*) FILTER (validation_status = 'REJECTED') AS rejected,
    count(is_flagged) AS labelled, avg(is_flagged::INT) AS fraud_rate
FROM results GROUP BY ALL
"""

ONLINE_BATCH_DISAGREEMENT = f"""{WITH_RESULTS},
arrived AS (SELECT *, {running_total_sql("ingest_seq")} AS day_total FROM typed),
online AS (SELECT ingest_seq, validation_status AS arrival_status FROM {judged("arrived")}),
alone AS (
    SELECT ingest_seq, validation_status AS stateless_status FROM {judged("typed", "v_amount")}
)
SELECT stateless_status, arrival_status, validation_status AS batch_status, count(*) AS n,
    sum({POSITIVE_AMOUNT})::DOUBLE AS total_amount
FROM results JOIN online USING (ingest_seq) JOIN alone USING (ingest_seq) GROUP BY ALL
"""

POLICY_COMPARISON = f"""{_WITH_BASELINE}
SELECT policy_id, baseline_status, validation_status AS policy_status, count(*) AS n,
    sum({POSITIVE_AMOUNT})::DOUBLE AS total_amount
FROM {judged("baseline, rule_policies", policy=STORED_POLICY)} GROUP BY ALL
"""

DAILY_LIMIT_SWEEP = f"""{WITH_RESULTS},
limits AS (SELECT range AS daily_limit FROM range(10000, 500001, 10000))
SELECT daily_limit, count(*) FILTER (list_contains(reported, 'RG-002')) AS violations,
    count(DISTINCT account_id) FILTER (list_contains(reported, 'RG-002')) AS accounts,
    count(*) FILTER (validation_status = 'REJECTED') AS rejected,
    rejected / nullif(count(ingest_seq), 0) AS rejection_rate
FROM limits
LEFT JOIN {judged("totals, limits", policy={"daily_limit_usd": "daily_limit"})} USING (daily_limit)
GROUP BY 1
"""

CALIBRATE_DAILY_LIMIT = f"""{WITH_RESULTS},
open AS (SELECT day_total FROM {_RESULTS_WITHOUT_LIMIT} WHERE validation_status != 'REJECTED'),
candidates AS (
    SELECT candidate::BIGINT AS candidate,
        (SELECT count(*) FROM typed) - sum(passes) OVER (ORDER BY candidate) AS n_rejected
    FROM (SELECT ceil(day_total) AS candidate, 1 AS passes FROM open UNION ALL SELECT 0, 0)
    WHERE candidate < 2 ** 63
)
SELECT target_pct, min(candidate) AS daily_limit, max(n_rejected)::BIGINT AS rejected,
    (SELECT count(*) FROM typed) - (SELECT count(*) FROM open) AS floor_rejected
FROM (SELECT unnest([10, 15, 20, 25, 30]) AS target_pct, (SELECT count(*) FROM typed) AS n)
LEFT JOIN candidates ON 100 * n_rejected <= target_pct * n
GROUP BY 1
"""

_WITH_ACCOUNT_DAYS = f"""{WITH_HISTORY}, days AS (
    SELECT account_id, tx_date, sum({POSITIVE_AMOUNT}) AS total, max(account_age_days) AS age
    FROM typed WHERE account_id IS NOT NULL AND tx_date IS NOT NULL GROUP BY ALL
)"""

SEGMENTED_DAILY_LIMITS = f"""{_WITH_ACCOUNT_DAYS}, bands AS (
    SELECT
        CASE WHEN age < 30 THEN 'new' WHEN age < 365 THEN 'established'
            WHEN age >= 365 THEN 'mature' ELSE 'unknown' END AS age_band,
        count(*) AS account_days,
        list(total ORDER BY total) AS sorted
    FROM days GROUP BY ALL
)
SELECT age_band, account_days, proposal::DOUBLE AS proposed_limit,
    len([t FOR t IN sorted IF t > 50000]) AS over_flat,
    len([t FOR t IN sorted IF t > proposal]) AS over_proposed
FROM (SELECT *, sorted[ceil(0.95 * account_days)::BIGINT] AS proposal FROM bands)
"""

HISTORY_BASED_DAILY_LIMIT = f"""{_WITH_ACCOUNT_DAYS}
SELECT d.account_id, d.tx_date, d.total::DOUBLE AS day_total, count(h.tx_date)::INT AS history_days,
    if(history_days >= 5, 3 * avg(h.total), 50000)::DOUBLE AS daily_limit,
    if(history_days >= 5, d.total * history_days > 3 * sum(h.total), d.total > 50000) AS exceeded
FROM days AS d
LEFT JOIN days AS h ON h.account_id = d.account_id AND h.tx_date < d.tx_date
    AND h.tx_date >= d.tx_date - 28
GROUP BY d.account_id, d.tx_date, d.total
"""

ACCEPTED_ONLY_DAILY_LIMIT = f"""{_WITH_BASELINE}, offered AS (
    SELECT ingest_seq,
        list({to_finite_decimal("contribution")})
            FILTER (validation_status != 'REJECTED' AND contribution < 60000)
            OVER (PARTITION BY account_id, tx_date ORDER BY v_time, ingest_seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM {_RESULTS_WITHOUT_LIMIT}
), walked AS (
    SELECT baseline.*,
        list_reduce(
            list_prepend(0::DECIMAL(30, 6), earlier), lambda so_far, next:
            if(so_far + next <= 50000, so_far + next, so_far)::DECIMAL(30, 6)
        ) AS spent
    FROM baseline JOIN offered USING (ingest_seq)
)
SELECT ingest_seq, spent::DOUBLE AS spent_before, validation_status, violated_rules,
    baseline_status AS batch_status
FROM {judged("walked", f"spent + {to_finite_decimal('least(contribution, 60000)')}")}
"""


def _setting_changes_sql(setting: str) -> str:
    current, default = STORED_POLICY[setting], SHIPPED_POLICY[setting]
    diff_cols = "was::DOUBLE AS old_number, now::DOUBLE AS new_number, NULL AS added, NULL AS removed"
    if default.startswith("["):
        entry = "e" if setting in ("disabled_rules", "required_fields") else "upper(e)"
        current, default = (
            f"list_sort(list_distinct([{entry} FOR e IN {x}]))"
            for x in (current, default)
        )
        diff_cols = """NULL AS old_number, NULL AS new_number,
            [e FOR e IN now IF e NOT IN was] AS added,
            [e FOR e IN was IF e NOT IN now] AS removed"""
    return f"""
        SELECT policy_id, '{setting}' AS setting, environment, effective_from, previous_policy_id,
            {diff_cols}, superseded
        FROM (
            SELECT *, coalesce(lag(now) OVER versions, {default}) AS was,
                lag(policy_id) OVER versions AS previous_policy_id,
                coalesce(lead(effective_from) OVER versions = effective_from, false) AS superseded
            FROM (SELECT *, {current} AS now FROM rule_policies)
            WINDOW versions AS (PARTITION BY environment ORDER BY effective_from, policy_id)
        ) WHERE was != now"""


POLICY_CHANGE_AUDIT = " UNION ALL ".join(map(_setting_changes_sql, SHIPPED_POLICY))


def _trial_sql(
    name: str, tx_types: str, low: int, high: int, disabled_rules: str = "[]::VARCHAR[]"
) -> str:
    condition = f"v_type IN ({tx_types}) AND v_amount >= {low} AND v_amount < {high}"
    added_rules = ((8, "CX-002", condition, False, True),)
    return f"""
        SELECT '{name}' AS trial, count(*) FILTER (rules_evaluated = 9) AS reached,
            count(*) FILTER ('CX-002' IN reported) AS violations,
            count(*) FILTER (is_new) AS newly_rejected,
            count(DISTINCT account_id) FILTER (is_new) AS accounts,
            count(*) FILTER (is_new AND is_flagged) AS fraud_caught
        FROM (
            SELECT t.*,
                t.validation_status = 'REJECTED' AND r.validation_status != 'REJECTED' AS is_new
            FROM {judged("totals", policy={"disabled_rules": disabled_rules}, added=added_rules)} AS t
            JOIN results AS r USING (ingest_seq)
        )"""


CUSTOM_RULE_TRIAL = f"""{WITH_RESULTS}
{_trial_sql("default", "'DEPOSIT'", 8000, 10000)}
UNION ALL {_trial_sql("lower", "'DEPOSIT'", 5000, 10000)}
UNION ALL {_trial_sql("debits", "'WITHDRAWAL', 'TRANSFER'", 8000, 12500)}
UNION ALL {_trial_sql("off", "'DEPOSIT'", 8000, 10000, "['CX-002']")}
"""
