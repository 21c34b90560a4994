"""The eight built-in compliance rules, as SQL conditions and messages over normalized values.

A condition that evaluates to null passes, so an invalid field is reported by the rule responsible
for it: RG-001 for the amount, RG-004 for the currency and RG-008 for the rest.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersieve.functions import clock, money
from ledgersieve.functions.sql import is_in, let, literal, quoted
from ledgersieve.operators.normalize import is_missing, typed
from ledgersieve.operators.totals import DAY_TOTAL
from ledgersieve.policy import Action, Policy, Rule, Severity
from ledgersieve.schema import FIELD_TYPES

DAILY_LIMIT = "RG-002"
FREQUENCY = "RG-003"
CURRENCY = "RG-004"
COUNTRY_RISK = "RG-005"
UNUSUAL_HOUR = "RG-007"

# Violation message templates, with %s placeholders. Downstream systems match on this text.
_MESSAGES = {
    "unusable_amount": "Amount is null or not a valid number",
    "not_positive": "Amount must be greater than 0, got %s",
    "over_limit": "Daily limit exceeded: $%s of $%s allowed",
    "too_frequent": (
        "New account (%s days old) exceeded frequency limit: %s transactions today (max %s)"
    ),
    "no_currency": "Currency is missing",
    "unlisted_currency": "Currency '%s' is not in the approved catalog %s",
    "risky_country": "Origin country '%s' is on the high-risk list; manual review required",
    "no_balance": "Cannot verify funds: balance_before is missing for a debit transaction",
    "short_of_funds": "Insufficient funds: amount $%s exceeds available balance $%s",
    "night": "High amount $%s at unusual hour %s UTC (%s window)",
    "schema": "Schema validation failed: %s%s",
    "missing_field": "'%s' is null or missing",
    "invalid_field": "'%s' has invalid type or value: '%s'",
    "more_problems": " (+%s more)",
}
_MAX_PROBLEMS_SHOWN = 5

_AMOUNT = typed("amount")
_BALANCE = typed("balance_before")
_ACCOUNT_AGE_DAYS = typed("account_age_days")
_DAILY_TX_COUNT = typed("daily_tx_count")
_TIMESTAMP = typed("timestamp")
_TRANSACTION_TYPE = f"upper({typed('transaction_type')})"


class SchemaProblem(NamedTuple):
    """A possible field-level violation of the schema rule; ``kind`` is missing or invalid."""

    field: str
    kind: str
    condition: str


def build_rules(
    policy: Policy, column_types: Mapping[str, str] = FIELD_TYPES
) -> list[Rule]:
    """Build the policy's ordered rule chain for the given schema, including disabled rules."""
    chain = [
        _build_positive_amount_rule(),
        _build_daily_limit_rule(policy),
        _build_frequency_rule(policy),
        _build_currency_rule(policy),
        _build_country_risk_rule(policy),
        _build_funds_rule(policy),
        _build_unusual_hour_rule(policy),
        _build_schema_rule(policy, column_types),
    ]
    for position, rule in policy.added_rules:
        if any(rule.rule_id == existing.rule_id for existing in chain):
            raise ValueError(f"the chain already has a rule {rule.rule_id}")
        chain.insert(len(chain) if position is None else position - 1, rule)
    return chain


def build_rule_conditions(policy: Policy, *rule_ids: str) -> list[str]:
    """Build a standalone SQL predicate for each given built-in rule; nulls become false."""
    conditions = {rule.rule_id: rule.condition for rule in build_rules(policy)}
    return [f"coalesce({conditions[rule_id]}, false)" for rule_id in rule_ids]


def is_night_hour(policy: Policy) -> str:
    """Return a SQL predicate for the policy's night hours, which never wrap past midnight."""
    hour = clock.utc_hour(_TIMESTAMP)
    start = literal(policy.start_hour_utc)
    end = literal(policy.end_hour_utc)
    return f"({hour} >= {start} AND {hour} < {end})"


def list_schema_problems(
    policy: Policy, column_types: Mapping[str, str]
) -> list[SchemaProblem]:
    """List every possible schema problem, in the order used in violation messages."""
    missing = [
        SchemaProblem(field, "missing", is_missing(field, column_types))
        for field in policy.required_fields
    ]
    invalid = [
        SchemaProblem(
            field,
            "invalid",
            f"({constraint}) IS NOT TRUE AND NOT {is_missing(field, column_types)}",
        )
        for field, constraint in _build_field_constraints(policy).items()
        if field in column_types
    ]
    return missing + invalid


def _build_positive_amount_rule() -> Rule:
    invalid_msg = _format_message_sql("unusable_amount")
    not_positive_msg = _format_message_sql("not_positive", money.spelled(_AMOUNT, 2))
    return Rule(
        "RG-001",
        Severity.CRITICAL,
        Action.REJECT,
        condition=f"({_AMOUNT} > 0) IS NOT TRUE",
        message=F.expr(f"IF({_AMOUNT} IS NULL, {invalid_msg}, {not_positive_msg})"),
        field="amount",
        needs_day_total=False,
    )


def _build_daily_limit_rule(policy: Policy) -> Rule:
    limit = float(policy.daily_limit_usd)
    return Rule(
        DAILY_LIMIT,
        Severity.HIGH,
        Action.REJECT,
        condition=f"{DAY_TOTAL} > {literal(limit)}",
        message=F.expr(
            _format_message_sql(
                "over_limit", money.spelled(DAY_TOTAL, 0), literal(f"{limit:,.0f}")
            )
        ),
        field="amount",
    )


def _build_frequency_rule(policy: Policy) -> Rule:
    max_daily_tx = literal(policy.max_daily_tx)
    return Rule(
        FREQUENCY,
        Severity.HIGH,
        Action.REJECT,
        condition=f"{_ACCOUNT_AGE_DAYS} < {literal(policy.new_account_max_age_days)} AND {_DAILY_TX_COUNT} > {max_daily_tx}",
        message=F.expr(
            _format_message_sql(
                "too_frequent", _ACCOUNT_AGE_DAYS, _DAILY_TX_COUNT, max_daily_tx
            )
        ),
        field="daily_tx_count",
        needs_day_total=False,
    )


def _build_currency_rule(policy: Policy) -> Rule:
    currency = typed("currency")
    allowed_codes = _normalize_codes(policy.allowed_currencies)
    unlisted_msg = _format_message_sql(
        "unlisted_currency", currency, literal(str(allowed_codes))
    )
    return Rule(
        CURRENCY,
        Severity.CRITICAL,
        Action.REJECT,
        condition=f"{is_in(f'upper({currency})', allowed_codes)} IS NOT TRUE",
        message=F.expr(
            f"IF({currency} IS NULL, {_format_message_sql('no_currency')}, {unlisted_msg})"
        ),
        field="currency",
        needs_day_total=False,
    )


def _build_country_risk_rule(policy: Policy) -> Rule:
    country = f"upper({typed('country_code')})"
    return Rule(
        COUNTRY_RISK,
        Severity.MEDIUM,
        Action.REVIEW,
        condition=is_in(country, _normalize_codes(policy.high_risk_countries)),
        message=F.expr(_format_message_sql("risky_country", country)),
        field="country_code",
        needs_day_total=False,
    )


def _build_funds_rule(policy: Policy) -> Rule:
    is_debit = is_in(_TRANSACTION_TYPE, _normalize_codes(policy.debit_types))
    insufficient_funds_msg = _format_message_sql(
        "short_of_funds", money.spelled(_AMOUNT, 2), money.spelled(_BALANCE, 2)
    )
    return Rule(
        "RG-006",
        Severity.CRITICAL,
        Action.REJECT,
        condition=f"{_AMOUNT} > 0 AND ({_AMOUNT} <= {_BALANCE}) IS NOT TRUE AND {is_debit}",
        message=F.expr(
            f"IF({_BALANCE} IS NULL, {_format_message_sql('no_balance')}, {insufficient_funds_msg})"
        ),
        field=F.expr(f"IF({_BALANCE} IS NULL, 'balance_before', 'amount')"),
        needs_day_total=False,
    )


def _build_unusual_hour_rule(policy: Policy) -> Rule:
    threshold = literal(float(policy.amount_threshold_usd))
    hour_range = literal(f"{policy.start_hour_utc:02d}:00-{policy.end_hour_utc:02d}:00")
    return Rule(
        UNUSUAL_HOUR,
        Severity.LOW,
        Action.REVIEW,
        condition=f"{_AMOUNT} > {threshold} AND {is_night_hour(policy)}",
        message=F.expr(
            _format_message_sql(
                "night",
                money.spelled(_AMOUNT, 2),
                clock.format_utc_time(_TIMESTAMP),
                hour_range,
            )
        ),
        field="timestamp",
        needs_day_total=False,
    )


def _build_schema_rule(policy: Policy, column_types: Mapping[str, str]) -> Rule:
    problems = list_schema_problems(policy, column_types)
    # Missing and invalid values both fail a required field's constraint, so one check covers both.
    required_constraints = {
        f: sql
        for f, sql in _build_field_constraints(policy).items()
        if f in policy.required_fields
    }
    conditions = [
        f"({constraint}) IS NOT TRUE" for constraint in required_constraints.values()
    ]
    conditions += [
        problem.condition
        for problem in problems
        if problem.field not in required_constraints
    ]
    failed_fields_sql = "".join(
        f"IF({p.condition}, {literal(p.field)}, NULL), " for p in problems
    )
    return Rule(
        "RG-008",
        Severity.CRITICAL,
        Action.REJECT,
        condition=" OR ".join(f"({condition})" for condition in conditions) or "false",
        message=_build_schema_message(problems),
        field=F.expr(f"coalesce({failed_fields_sql}string(NULL))"),
        needs_day_total=False,
    )


def _build_schema_message(problems: list[SchemaProblem]) -> Column:
    messages_sql = ", ".join(
        f"IF({p.condition}, {_problem_message_sql(p)}, NULL)" for p in problems
    )
    shown_messages = f"array_join(slice(found, 1, {_MAX_PROBLEMS_SHOWN}), '; ')"
    overflow_suffix = _format_message_sql(
        "more_problems", f"size(found) - {_MAX_PROBLEMS_SHOWN}"
    )
    message = _format_message_sql(
        "schema",
        shown_messages,
        f"IF(size(found) > {_MAX_PROBLEMS_SHOWN}, {overflow_suffix}, '')",
    )
    message_array = f"array_compact(CAST(array({messages_sql}) AS array<string>))"
    return F.expr(let("found", message_array, message))


def _problem_message_sql(problem: SchemaProblem) -> str:
    if problem.kind == "missing":
        return _format_message_sql("missing_field", literal(problem.field))
    return _format_message_sql(
        "invalid_field", literal(problem.field), f"string({quoted(problem.field)})"
    )


def _build_field_constraints(policy: Policy) -> dict[str, str]:
    """Build per-field SQL constraints on non-missing values. Unlisted fields accept any string."""
    return {
        "amount": f"{_AMOUNT} IS NOT NULL",
        "transaction_type": is_in(
            _TRANSACTION_TYPE, _normalize_codes(policy.valid_transaction_types)
        ),
        "timestamp": f"{_TIMESTAMP} IS NOT NULL",
        "account_age_days": f"{_ACCOUNT_AGE_DAYS} >= 0",
        "daily_tx_count": f"{_DAILY_TX_COUNT} >= 0",
        "balance_before": f"{_BALANCE} IS NOT NULL",
    }


def _normalize_codes(codes: Iterable[str]) -> list[str]:
    return sorted({code.upper() for code in codes})


def _format_message_sql(message_key: str, *values: str) -> str:
    first, *rest = map(literal, _MESSAGES[message_key].split("%s"))
    fragments = [
        f"string({value}), {text}" for value, text in zip(values, rest, strict=True)
    ]
    return f"concat({', '.join([first, *fragments])})"
