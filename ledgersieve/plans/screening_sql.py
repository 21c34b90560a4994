"""DuckDB reference SQL for the screening queries."""

from ledgersieve.plans.inputs_sql import (
    STORED_POLICY,
    TOTALS_CTE,
    TYPED_FEED_CTE,
    WITH_HISTORY,
    WITH_RESULTS,
    WITH_TOTALS,
    judged,
    running_total_sql,
    strip,
)

FIELD_LIST = """transaction_id, account_id, amount, currency, transaction_type, "timestamp",
    country_code, merchant_category, account_age_days, daily_tx_count, is_flagged, balance_before"""
VERDICT = "validation_status, violated_rules, violation_count, rules_evaluated"


def _format_money(value: str, decimals: int = 2) -> str:
    return f"format('{{:,.{decimals}f}}', {value})"


def feed_with_reasons(total_expr: str) -> str:
    """Build a WITH clause that exposes the validated raw feed as the ``results`` CTE.

    The ``possible`` column holds a violation struct for every rule, whether or not the row
    violates it.
    """
    violation_templates = [
        (
            "CRITICA",
            f"""if(v_amount IS NULL, 'Amount is null or not a valid number',
                'Amount must be greater than 0, got ' || {_format_money("v_amount")})""",
            "'amount'",
        ),
        (
            "ALTA",
            f"'Daily limit exceeded: $' || {_format_money(total_expr, 0)} || ' of $50,000 allowed'",
            "'amount'",
        ),
        (
            "ALTA",
            """'New account (' || v_age || ' days old) exceeded frequency limit: ' || v_count
                || ' transactions today (max 20)'""",
            "'daily_tx_count'",
        ),
        (
            "CRITICA",
            f"""if(v_currency IS NULL, 'Currency is missing', $$Currency '$$ || {strip("currency")}
                || $$' is not in the approved catalog ['CAD', 'DOP', 'EUR', 'GBP', 'USD']$$)""",
            "'currency'",
        ),
        (
            "MEDIA",
            """$$Origin country '$$ || v_country
                || $$' is on the high-risk list; manual review required$$""",
            "'country_code'",
        ),
        (
            "CRITICA",
            f"""if(v_balance IS NULL,
                'Cannot verify funds: balance_before is missing for a debit transaction',
                'Insufficient funds: amount $' || {_format_money("v_amount")}
                    || ' exceeds available balance $' || {_format_money("v_balance")})""",
            "if(v_balance IS NULL, 'balance_before', 'amount')",
        ),
        (
            "BAJA",
            f"""'High amount $' || {_format_money("v_amount")} || ' at unusual hour '
                || strftime(v_time, '%H:%M') || ' UTC (02:00-05:00 window)'""",
            "'timestamp'",
        ),
        (
            "CRITICA",
            """'Schema validation failed: ' || array_to_string(sentences[1:5], '; ')
                || if(len(sentences) > 5, ' (+' || (len(sentences) - 5) || ' more)', '')""",
            "(missing_fields || invalid_fields)[1]",
        ),
    ]
    violation_structs = ", ".join(
        f"{{'rule_id': 'RG-00{i}', 'severity': '{severity}', 'message': {message}, 'field': {field}}}"
        for i, (severity, message, field) in enumerate(violation_templates, start=1)
    )
    return f"""WITH {TYPED_FEED_CTE}, {TOTALS_CTE}, worded AS (
        SELECT *,
            [$$'$$ || f || $$' is null or missing$$ FOR f IN missing_fields]
            || [$$'$$ || f || $$' has invalid type or value: '$$ || CASE f
                    WHEN 'amount' THEN amount
                    WHEN 'transaction_type' THEN transaction_type
                    WHEN 'timestamp' THEN "timestamp"
                    WHEN 'account_age_days' THEN account_age_days
                    WHEN 'daily_tx_count' THEN daily_tx_count
                    ELSE balance_before
                END || $$'$$ FOR f IN invalid_fields] AS sentences
        FROM {judged("totals", total_expr)}
    ), results AS (
        SELECT *, [v FOR v IN possible IF list_contains(reported, v.rule_id)] AS violations
        FROM (SELECT *, [{violation_structs}] AS possible FROM worded)
    )"""


def _rule_violations_sql(rule_number: int) -> str:
    return f"""{feed_with_reasons("day_total")}
        SELECT ingest_seq, transaction_id, unnest(possible[{rule_number}])
        FROM results WHERE list_contains(hits, 'RG-00{rule_number}')"""


VALIDATE_BATCH = f"""{WITH_RESULTS}
SELECT ingest_seq, {FIELD_LIST}, load_date, {VERDICT} FROM results
"""

VALIDATE_RAW_BATCH = f"""{feed_with_reasons("day_total")}
SELECT ingest_seq, {FIELD_LIST}, memo, validation_status, violated_rules, violation_count,
    to_json(violations)::VARCHAR AS violations_json, rules_evaluated
FROM results
"""

DAILY_RUNNING_TOTAL = f"""{WITH_TOTALS}
SELECT ingest_seq, account_id, tx_date, day_total AS daily_accumulated_usd FROM totals
"""

RULE_AMOUNT = _rule_violations_sql(1)
RULE_DAILY_LIMIT = _rule_violations_sql(2)
RULE_FREQUENCY = _rule_violations_sql(3)
RULE_CURRENCY = _rule_violations_sql(4)
RULE_COUNTRY_RISK = _rule_violations_sql(5)
RULE_FUNDS = _rule_violations_sql(6)
RULE_UNUSUAL_HOUR = _rule_violations_sql(7)
RULE_SCHEMA = _rule_violations_sql(8)

VALIDATE_CHAIN = f"""{feed_with_reasons("v_amount")}
SELECT ingest_seq, transaction_id, violations, rules_evaluated FROM results
"""

VALIDATE_STATUS = f"""WITH {TYPED_FEED_CTE}, by_action AS (
    SELECT *,
        [r FOR r IN reported IF r NOT IN ('RG-005', 'RG-007')] AS rejects,
        [r FOR r IN reported IF r IN ('RG-005', 'RG-007')] AS reviews
    FROM {judged("typed", "v_amount")}
)
SELECT ingest_seq, validation_status, (rejects || reviews)[1] AS decided_by,
    len(rejects)::INT AS reject_violations, len(reviews)::INT AS review_violations
FROM by_action
"""

LATEST_POLICY_RESULTS = judged(
    """totals LEFT JOIN (
        FROM rule_policies WHERE environment = 'production'
        ORDER BY effective_from DESC, policy_id DESC LIMIT 1
    ) ON true""",
    policy=STORED_POLICY,
)

VALIDATE_WITH_POLICY = f"""{WITH_TOTALS}
SELECT ingest_seq, policy_id, {VERDICT} FROM {LATEST_POLICY_RESULTS}
"""

VALIDATE_AS_OF_POLICY = f"""{WITH_TOTALS}, in_force AS (
    FROM totals
    LEFT JOIN rule_policies ON environment = 'production' AND effective_from <= "timestamp"
    QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY effective_from DESC, policy_id DESC)
        = 1
)
SELECT ingest_seq, policy_id, {VERDICT} FROM {judged("in_force", policy=STORED_POLICY)}
"""

VALIDATE_WITH_TOTALS = f"""{WITH_HISTORY}, claims AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, daily_accumulated_usd AS claim
    FROM supplied_totals WHERE NOT isnan(daily_accumulated_usd)
    ORDER BY supplied_at DESC, daily_accumulated_usd DESC
), matched AS (
    SELECT *, coalesce(claim, v_amount) AS total_used
    FROM typed LEFT JOIN claims USING (transaction_id)
)
SELECT ingest_seq, total_used, if(claim IS NULL, 'own_amount', 'supplied') AS total_source,
    {VERDICT}
FROM {judged("matched", "total_used")}
"""

_LARGE_BET = f"upper({strip('merchant_category')}) = 'BETTING' AND v_amount > 1000"
_STRUCTURING = "v_type = 'DEPOSIT' AND v_amount >= 8000 AND v_amount < 10000"
_CUSTOM_RULES = (
    (3, "CX-001", _LARGE_BET, True, False),
    (9, "CX-002", _STRUCTURING, False, True),
)

VALIDATE_CUSTOM_RULE = f"""{WITH_TOTALS}
SELECT ingest_seq, {VERDICT} FROM {judged("totals", added=_CUSTOM_RULES)}
"""

VALIDATE_PLAIN_TABLE = f"""{WITH_HISTORY}, totals AS (
    SELECT *, {running_total_sql(f"v_time, {FIELD_LIST}, ingest_seq")} AS day_total FROM typed
)
SELECT {FIELD_LIST}, day_total AS daily_accumulated_usd, {VERDICT} FROM {judged("totals")}
"""

CONVERTED_DAILY_LIMIT = f"""{WITH_RESULTS}, rated AS (
    SELECT *, if(v_currency = 'USD', 1, (
        SELECT first(usd_per_unit ORDER BY rate_date DESC, rate_id DESC) FROM exchange_rates AS x
        WHERE upper({strip("x.currency")}) = v_currency AND rate_date <= tx_date
            AND isfinite(usd_per_unit) AND usd_per_unit > 0
    )) AS rate FROM typed
), priced AS (
    SELECT *, CASE WHEN isinf(v_amount) THEN v_amount ELSE round(
        v_amount::DECIMAL(22, 6) * coalesce(rate, 1)::DECIMAL(16, 10), 6)::DOUBLE END AS amount_usd
    FROM rated
), converted AS (
    SELECT *, {running_total_sql("v_time, ingest_seq")} AS day_total
    FROM (SELECT * REPLACE (if(amount_usd > 0, amount_usd, 0) AS contribution) FROM priced)
)
SELECT ingest_seq, rate AS usd_per_unit, amount_usd, c.day_total AS daily_accumulated_usd,
    c.validation_status, c.violated_rules, results.validation_status AS batch_status,
    c.validation_status != results.validation_status AS changed
FROM {judged("converted")} AS c JOIN results USING (ingest_seq)
"""
