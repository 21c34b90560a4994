"""Tests for Python rules in the rule chain, including per-record error isolation."""

import pytest

from ledgersieve import (
    SHIPPED,
    Action,
    Finding,
    Severity,
    python_rule,
    screen,
    validate,
)
from ledgersieve.operators.validation import decisions
from ledgersieve.operators.versions import backtest_rule, validate_as_of
from tests.support import collect_rows, text_transactions, transactions, values


def by_memo(record, day_total):
    match record["memo"]:
        case "raise":
            return 1 / 0
        case "object":
            return Finding(f"Objection at {day_total:.0f}", "memo")
        case "nonsense":
            return 7
        case "garbled":
            raise ValueError("\ud800")


@pytest.fixture
def feed(any_session):
    memos = ("raise", "object", None, "nonsense", "garbled")
    return text_transactions(
        any_session, *({"memo": memo} for memo in memos), {"amount": "0"}
    )


@pytest.mark.parametrize(
    ("severity", "reached"), [(Severity.CRITICAL, 2), (Severity.LOW, 9)]
)
def test_rule_error_rejects_record_with_rule_severity(feed, severity, reached):
    policy = SHIPPED.with_rule(
        python_rule("PY", severity, Action.REVIEW, by_memo), position=2
    )
    results = values(
        validate(feed, policy), "validation_status", "rules_evaluated", "violations"
    )
    statuses, counts, violations = zip(*results)
    assert statuses == (
        "REJECTED",
        "REVIEW",
        "APPROVED",
        "REJECTED",
        "REJECTED",
        "REJECTED",
    )
    assert counts == (reached, reached, 9, reached, reached, 1)
    error = "Internal error evaluating rule: division by zero"
    assert [tuple(violation.values()) for (violation,) in violations[:2]] == [
        ("PY", severity, error, None),
        ("PY", severity, "Objection at 480", "memo"),
    ]


def test_rule_receives_all_columns_and_runs_once_per_record(spark):
    call_count = spark.sparkContext.accumulator(0)

    def describe_record(record, day_total):
        call_count.add(1)
        return Finding(
            f"{len(record)} {record['a.b']} {record.typed('timestamp').isoformat()}"
        )

    df = transactions(spark, {}, {}).selectExpr("*", "'mine' AS `a.b`")
    policy = SHIPPED.with_rule(
        python_rule("PY", Severity.LOW, Action.REVIEW, describe_record)
    )
    *_, ((violation,),) = collect_rows(validate(df, policy).select("violations"))
    assert (violation["message"], call_count.value) == (
        "15 mine 2025-03-04T16:20:00+00:00",
        2,
    )
    assert values(validate(df, policy.without("PY")), "violations") == [[], []]
    assert call_count.value == 2


def test_python_rule_works_across_validation_operators(spark):
    df = text_transactions(spark, {"memo": "raise"}, {"memo": "object"}, {})
    policy = SHIPPED.with_rule(python_rule("PY", Severity.LOW, Action.REVIEW, by_memo))
    assert values(screen(df, "PY", policy), "field") == [None, "memo"]
    violation_counts = values(
        decisions(df, policy), "reject_violations", "review_violations"
    )
    assert violation_counts == [(1, 0), (0, 1), (0, 0)]
    statuses = values(validate_as_of(df, [], policy, reasons=True), "validation_status")
    assert statuses == ["REJECTED", "REVIEW", "APPROVED"]
    assert collect_rows(backtest_rule(df, "PY", {"on": policy})) == [
        ("on", 3, 2, 1, 1, 0)
    ]
