"""Compliance screening of bank transactions on Apache Spark."""

from ledgersieve.operators.normalize import normalize, typed
from ledgersieve.operators.period import Period
from ledgersieve.operators.python_rules import Finding, Record, python_rule
from ledgersieve.operators.totals import DAY_TOTAL, daily_running_total
from ledgersieve.operators.validation import (
    screen,
    validate,
    validate_alone,
    validate_with_totals,
)
from ledgersieve.policy import SHIPPED, Action, Policy, Rule, Severity
from ledgersieve.sources.policies import load_policy

__all__ = [
    "DAY_TOTAL",
    "SHIPPED",
    "Action",
    "Finding",
    "Period",
    "Policy",
    "Record",
    "Rule",
    "Severity",
    "daily_running_total",
    "load_policy",
    "normalize",
    "python_rule",
    "screen",
    "typed",
    "validate",
    "validate_alone",
    "validate_with_totals",
]
