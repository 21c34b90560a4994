"""Example custom rules, implemented as Column expressions or Python functions."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from ledgersieve.operators.normalize import typed
from ledgersieve.operators.python_rules import Finding, Record, python_rule
from ledgersieve.policy import Action, Policy, Rule, Severity

STRUCTURING = "CX-002"


def build_large_bet_rule() -> Rule:
    """Build a rule that flags large bets for review and short-circuits the chain."""
    is_bet = F.upper(typed("merchant_category")) == "BETTING"
    return Rule(
        "CX-001",
        Severity.CRITICAL,
        Action.REVIEW,
        condition=is_bet & (F.col(typed("amount")) > 1_000),
        message="Bet above $1,000; manual review required",
        field="merchant_category",
        needs_day_total=False,
    )


def structuring(
    types: Sequence[str] = ("DEPOSIT",),
    min_amount: float = 8_000,
    max_amount: float = 10_000,
) -> Rule:
    """Build a rule that rejects amounts just below a reporting threshold."""
    amount = F.col(typed("amount"))
    matches_type = F.upper(typed("transaction_type")).isin(
        [name.upper() for name in types]
    )
    return Rule(
        STRUCTURING,
        Severity.LOW,
        Action.REJECT,
        condition=matches_type & (amount >= min_amount) & (amount < max_amount),
        message=f"Amount just below the ${max_amount:,.0f} reporting threshold",
        field="amount",
        needs_day_total=False,
    )


def total_within_balance(record: Record, day_total: float | None) -> Finding | None:
    """Flag a daily total above the balance; raise ValueError if the balance is missing or zero."""
    balance = record.typed("balance_before")
    if not balance:
        raise ValueError("no balance")
    exceeds_balance = day_total is not None and day_total > balance
    return (
        Finding("Total exceeds balance", "balance_before") if exceeds_balance else None
    )


def no_gift_memo(record: Record, day_total: float | None) -> Finding | None:
    """Flag a memo containing "gift"; raise ValueError if the memo is not ASCII."""
    memo = record.get("memo") or ""
    if not memo.isascii():
        raise ValueError("not ASCII")
    return Finding("Gift memo", "memo") if "gift" in memo.lower() else None


def with_python_rules(policy: Policy) -> Policy:
    """Insert the balance check after the frequency rule and the memo check after the funds rule."""
    balance_rule = python_rule(
        "CX-003", Severity.MEDIUM, Action.REVIEW, total_within_balance
    )
    memo_rule = python_rule("CX-004", Severity.CRITICAL, Action.REVIEW, no_gift_memo)
    return policy.with_rule(balance_rule, position=4).with_rule(memo_rule, position=8)
