"""Shared DuckDB reference SQL for type conversion, running totals and the rule chain.

The SQL favours clarity over scalability and does not reuse the library's own expressions.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DIGITS_PATTERN = r"\d+(_\d+)*"
_NUMBER_PATTERN = rf"[+-]?(({_DIGITS_PATTERN}\.?|({_DIGITS_PATTERN})?\.{_DIGITS_PATTERN})(e[+-]?{_DIGITS_PATTERN})?|inf|infinity)"
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d|\d{8})"
    r"(?:[T ](\d\d|\d\d:?\d\d|(?:\d\d:\d\d:\d\d|\d{6})(?:[.,]\d+)?)(Z|[+-]\d\d(?::?\d\d)?)?)?$"
)


def strip(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def to_finite_decimal(amount: str, condition: str = "true") -> str:
    """Return SQL that casts a finite amount to decimal if ``condition`` holds, else yields null."""
    return f"CASE WHEN isfinite({amount}) AND {condition} THEN {amount}::DECIMAL(30, 6) END"


def _parse_double(column: str) -> str:
    trimmed = strip(column)
    return f"""CASE WHEN regexp_full_match({trimmed}, '(?i){_NUMBER_PATTERN}')
        THEN try_cast(replace({trimmed}, '_', '') AS DOUBLE) END"""


def _parse_bigint(column: str) -> str:
    value = f"({_parse_double(column)})"
    return f"CASE WHEN {value} = floor({value}) THEN try_cast({value} AS BIGINT) END"


def _present_fields_sql(columns: str, **overrides: str) -> str:
    values = {
        name: overrides.get(name, strip(f'"{name}"::VARCHAR'))
        for name in columns.split()
    }
    names = ", ".join(
        f"if({value} IS NULL, '', '{name}')" for name, value in values.items()
    )
    return f"[{names}] AS present"


_FIELDS = """transaction_id account_id amount currency transaction_type timestamp country_code
    merchant_category account_age_days daily_tx_count is_flagged balance_before"""

_CODES = f"""upper({strip("currency")}) AS v_currency,
    upper({strip("transaction_type")}) AS v_type,
    upper({strip("country_code")}) AS v_country,
    v_time::DATE AS tx_date,
    CASE WHEN v_amount > 0 THEN v_amount ELSE 0 END AS contribution"""

TYPED_HISTORY_CTE = f"""typed AS (
    SELECT *,
        {nan_to_null("amount")} AS v_amount,
        {nan_to_null("balance_before")} AS v_balance,
        account_age_days AS v_age,
        daily_tx_count AS v_count,
        make_timestamp(epoch_us("timestamp")) AS v_time,
        {_CODES},
        {_present_fields_sql(f"ingest_seq {_FIELDS} load_date", amount="v_amount", balance_before="v_balance")}
    FROM bank_transactions
)"""

TYPED_FEED_CTE = rf"""spelled AS (
    SELECT *,
        regexp_extract({strip('"timestamp"')}, '{_ISO_TIMESTAMP_PATTERN}', ['day', 'clock', 'zone']) AS iso,
        rpad(regexp_replace(iso['clock'], '\D', '', 'g'), 12, '0') AS clock,
        rpad(regexp_replace(iso['zone'], '\D', '', 'g'), 4, '0') AS zone
    FROM raw_transactions
), typed AS (
    SELECT *,
        {_parse_double("amount")} AS v_amount,
        {_parse_double("balance_before")} AS v_balance,
        {_parse_bigint("account_age_days")} AS v_age,
        {_parse_bigint("daily_tx_count")} AS v_count,
        CASE lower({strip("is_flagged")})
            WHEN 'true' THEN true WHEN '1' THEN true WHEN 'false' THEN false WHEN '0' THEN false
        END AS v_label,
        CASE WHEN iso['day'] >= '0001' AND clock[1:2] < '24' AND clock[3:4] < '60'
                AND clock[5:6] < '60' AND zone[1:2] < '24' AND zone[3:4] < '60'
            THEN try_strptime(replace(iso['day'], '-', '') || clock, '%Y%m%d%H%M%S%f')
                + to_minutes((zone[1:2]::INT * 60 + zone[3:4]::INT) * if(iso['zone'] ^@ '-', 1, -1))
        END AS v_time,
        {_CODES},
        {_present_fields_sql(f"ingest_seq {_FIELDS} memo")}
    FROM spelled
)"""


def running_total_sql(order: str) -> str:
    """Return SQL for the account's daily running total in ``order``, including the current row."""
    window = f"OVER (PARTITION BY account_id, tx_date ORDER BY {order})"
    return f"""CASE
        WHEN tx_date IS NULL THEN coalesce(({to_finite_decimal("contribution")})::DOUBLE, contribution)
        WHEN bool_or(isinf(contribution)) {window} THEN 'inf'::DOUBLE
        ELSE (sum({to_finite_decimal("contribution")}) {window})::DOUBLE
    END"""


TOTALS_CTE = f"totals AS (SELECT *, {running_total_sql('v_time, ingest_seq')} AS day_total FROM typed)"

RULE_IDS = (
    "['RG-001', 'RG-002', 'RG-003', 'RG-004', 'RG-005', 'RG-006', 'RG-007', 'RG-008']"
)

SHIPPED_POLICY = {
    "daily_limit_usd": "50000",
    "max_daily_tx": "20",
    "new_account_max_age_days": "30",
    "allowed_currencies": "['USD', 'DOP', 'EUR', 'CAD', 'GBP']",
    "high_risk_countries": "['IR', 'KP', 'SY', 'CU', 'VE', 'MM', 'AF', 'YE']",
    "debit_types": "['WITHDRAWAL', 'TRANSFER']",
    "start_hour_utc": "2",
    "end_hour_utc": "5",
    "amount_threshold_usd": "5000",
    "required_fields": """['transaction_id', 'account_id', 'amount', 'currency', 'transaction_type',
        'timestamp', 'account_age_days', 'daily_tx_count', 'balance_before']""",
    "valid_transaction_types": "['TRANSFER', 'PAYMENT', 'WITHDRAWAL', 'DEPOSIT']",
    "disabled_rules": "[]::VARCHAR[]",
}
REQUIRED_FIELDS = SHIPPED_POLICY["required_fields"]

# Policy parameters for rows joined to rule_policies. Unmatched rows fall back to the defaults.
STORED_POLICY = {
    **{name: f"coalesce({name}, {value})" for name, value in SHIPPED_POLICY.items()},
    "high_risk_countries": f"""CASE WHEN policy_id IS NULL
        THEN {SHIPPED_POLICY["high_risk_countries"]} ELSE coalesce(high_risk_countries, []) END""",
}


def _in_list_sql(code: str, entries: str) -> str:
    return (
        f"coalesce(list_contains([upper(entry) FOR entry IN {entries}], {code}), false)"
    )


def schema_problems_sql(policy: dict[str, str] = SHIPPED_POLICY) -> str:
    """Return SQL for the ``missing_fields`` and ``invalid_fields`` columns."""
    return f"""
        [f FOR f IN {policy["required_fields"]} IF NOT list_contains(present, f)] AS missing_fields,
        [f FOR f IN [
            if(v_amount IS NULL, 'amount', NULL),
            if({_in_list_sql("v_type", policy["valid_transaction_types"])}, NULL, 'transaction_type'),
            if(v_time IS NULL, 'timestamp', NULL),
            if(v_age >= 0, NULL, 'account_age_days'),
            if(v_count >= 0, NULL, 'daily_tx_count'),
            if(v_balance IS NULL, 'balance_before', NULL)
        ] IF list_contains(present, f)] AS invalid_fields"""


def judged(
    source: str,
    total: str = "day_total",
    policy: dict[str, str] | None = None,
    added: tuple[tuple[int, str, str, bool, bool], ...] = (),
) -> str:
    """Return a subquery adding ``hits``, ``reported`` hits and validation results to ``source``.

    ``policy`` overrides the default parameters. ``added`` holds custom rules as tuples of
    (index, id, condition, critical, rejects).
    """
    params = SHIPPED_POLICY | (policy or {})
    is_debit = _in_list_sql("v_type", params["debit_types"])
    is_night = f"hour(v_time) >= {params['start_hour_utc']} AND hour(v_time) < {params['end_hour_utc']}"
    exceeds_frequency = f"v_age < {params['new_account_max_age_days']} AND v_count > {params['max_daily_tx']}"
    chain = [
        ("RG-001", "v_amount IS NULL OR v_amount <= 0", True, True),
        ("RG-002", f"{total} > {params['daily_limit_usd']}", False, True),
        ("RG-003", exceeds_frequency, False, True),
        (
            "RG-004",
            f"NOT {_in_list_sql('v_currency', params['allowed_currencies'])}",
            True,
            True,
        ),
        (
            "RG-005",
            _in_list_sql("v_country", params["high_risk_countries"]),
            False,
            False,
        ),
        ("RG-006", f"{is_debit} AND v_amount > greatest(v_balance, 0)", True, True),
        (
            "RG-007",
            f"{is_night} AND v_amount > {params['amount_threshold_usd']}",
            False,
            False,
        ),
        ("RG-008", "len(missing_fields) + len(invalid_fields) > 0", True, True),
    ]
    for index, *rule in added:
        chain.insert(index, rule)
    hit_exprs = ", ".join(
        f"if({condition}, '{rule_id}', NULL)" for rule_id, condition, _, _ in chain
    )
    rule_ids = [rule_id for rule_id, *_ in chain]
    critical_ids = [rule_id for rule_id, _, is_critical, _ in chain if is_critical]
    rejecting_ids = [rule_id for rule_id, _, _, rejects in chain if rejects]
    return f"""(
        SELECT *,
            CASE
                WHEN list_has_any(reported, {rejecting_ids}) THEN 'REJECTED'
                WHEN len(reported) > 0 THEN 'REVIEW'
                ELSE 'APPROVED'
            END AS validation_status,
            coalesce(array_to_string(reported, '|'), '') AS violated_rules,
            len(reported)::INT AS violation_count,
            coalesce(list_position(enabled, ended_by), len(enabled))::INT AS rules_evaluated
        FROM (SELECT *, hits[1:coalesce(list_position(hits, ended_by), 99)] AS reported
        FROM (SELECT *, [r FOR r IN hits IF list_contains({critical_ids}, r)][1] AS ended_by
        FROM (SELECT *, [r FOR r IN [{hit_exprs}] IF list_contains(enabled, r)] AS hits
        FROM (SELECT *, {schema_problems_sql(params)},
            [r FOR r IN {rule_ids} IF NOT list_contains({params["disabled_rules"]}, r)] AS enabled
        FROM {source}))))
    )"""


WITH_HISTORY = f"WITH {TYPED_HISTORY_CTE}"
WITH_TOTALS = f"{WITH_HISTORY}, {TOTALS_CTE}"
WITH_RESULTS = f"""{WITH_TOTALS},
    results AS {judged("totals")},
    rules AS (SELECT unnest({RULE_IDS}) AS rule_id)"""

FINITE_AMOUNT = to_finite_decimal("amount")
POSITIVE_AMOUNT = f"coalesce({to_finite_decimal('amount', 'amount > 0')}, 0)"


def half_even_percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half-even to two decimals using integer arithmetic."""
    quotient = f"(10000 * {numerator} // nullif({denominator}, 0))"
    remainder = f"(10000 * {numerator} % nullif({denominator}, 0))"
    return f"({quotient} + (2 * {remainder} + {quotient} % 2 > {denominator})::INT)::DOUBLE / 100"
