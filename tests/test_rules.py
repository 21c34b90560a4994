"""Tests for the individual validation rules and the rule chain."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgersieve import (
    DAY_TOTAL,
    SHIPPED,
    Action,
    Rule,
    Severity,
    daily_running_total,
    normalize,
    screen,
    typed,
    validate,
    validate_alone,
)
from ledgersieve.operators.chain import MAX_RULES
from ledgersieve.schema import FIELDS, VERDICT_COLUMNS
from tests.support import text_transactions, transactions, utc, values

NIGHT_TIMESTAMP = "2025-03-04T03:07:00Z"
DEBIT = {"transaction_type": "withdrawal"}
ALL_NULL_FIELDS = dict.fromkeys(FIELDS)

# Rule ID -> [(overrides for the valid transaction, expected violation message or None)].
RULE_CASES = {
    "RG-001": [
        ({"amount": "0.01"}, None),
        ({"amount": "inf"}, None),
        ({"amount": "-0"}, "Amount must be greater than 0, got -0.00"),
        ({"amount": "-1250"}, "Amount must be greater than 0, got -1,250.00"),
        ({"amount": "nan"}, "Amount is null or not a valid number"),
        ({"amount": None}, "Amount is null or not a valid number"),
    ],
    "RG-002": [
        ({"amount": "50000"}, None),
        ({"amount": "2400.5"}, "Daily limit exceeded: $52,400 of $50,000 allowed"),
        ({"amount": "junk"}, "Daily limit exceeded: $52,400 of $50,000 allowed"),
        ({"amount": "inf"}, "Daily limit exceeded: $inf of $50,000 allowed"),
        ({"account_id": "a-1 "}, None),
    ],
    "RG-003": [
        ({"account_age_days": "30", "daily_tx_count": "21"}, None),
        ({"account_age_days": "29", "daily_tx_count": "20"}, None),
        ({"account_age_days": "2.5", "daily_tx_count": "99"}, None),
        (
            {"account_age_days": "-1", "daily_tx_count": "0021.0"},
            "New account (-1 days old) exceeded frequency limit: 21 transactions today (max 20)",
        ),
    ],
    "RG-004": [
        ({"currency": " eur\xa0"}, None),
        ({"currency": "\t"}, "Currency is missing"),
        (
            {"currency": " Btc"},
            "Currency 'Btc' is not in the approved catalog ['CAD', 'DOP', 'EUR', 'GBP', 'USD']",
        ),
    ],
    "RG-005": [
        ({"country_code": None}, None),
        ({"country_code": "VEN"}, None),
        (
            {"country_code": "ve "},
            "Origin country 'VE' is on the high-risk list; manual review required",
        ),
    ],
    "RG-006": [
        (DEBIT | {"amount": "3000"}, None),
        (DEBIT | {"amount": "-5", "balance_before": None}, None),
        ({"amount": "9000"}, None),
        (
            {"transaction_type": "TRANSFER", "balance_before": "-1250"},
            "Insufficient funds: amount $240.00 exceeds available balance $-1,250.00",
        ),
        (
            DEBIT | {"balance_before": "n/a"},
            "Cannot verify funds: balance_before is missing for a debit transaction",
        ),
    ],
    "RG-007": [
        ({"amount": "5000", "timestamp": NIGHT_TIMESTAMP}, None),
        ({"amount": "7000", "timestamp": "2025-03-04T05:00:00Z"}, None),
        ({"amount": "7000", "timestamp": "2025-03-04T03:00:00+03:00"}, None),
        (
            {"amount": "5000.01", "timestamp": "2025-03-03T22:00:00-04:00"},
            "High amount $5,000.01 at unusual hour 02:00 UTC (02:00-05:00 window)",
        ),
    ],
    "RG-008": [
        ({"country_code": None, "merchant_category": "", "is_flagged": "?"}, None),
        (
            {"transaction_type": " swap", "daily_tx_count": " "},
            "Schema validation failed: 'daily_tx_count' is null or missing; "
            "'transaction_type' has invalid type or value: ' swap'",
        ),
        (
            ALL_NULL_FIELDS,
            "Schema validation failed: 'transaction_id' is null or missing; "
            "'account_id' is null or missing; 'amount' is null or missing; "
            "'currency' is null or missing; 'transaction_type' is null or missing (+4 more)",
        ),
    ],
}

# Each case is (overrides for the valid transaction, expected verdict).
STATUS_CASES = [
    ({}, ("APPROVED", "", 0, 8)),
    ({"country_code": "CU"}, ("REVIEW", "RG-005", 1, 8)),
    (
        {"country_code": "CU", "amount": "6e3", "timestamp": NIGHT_TIMESTAMP},
        ("REVIEW", "RG-005|RG-007", 2, 8),
    ),
    ({"country_code": "CU", "amount": "6e4"}, ("REJECTED", "RG-002|RG-005", 2, 8)),
    ({"amount": "0", "currency": "XXX"}, ("REJECTED", "RG-001", 1, 1)),
    ({"currency": "XXX", "country_code": "CU"}, ("REJECTED", "RG-004", 1, 4)),
    (
        DEBIT | {"amount": "7e4", "timestamp": NIGHT_TIMESTAMP},
        ("REJECTED", "RG-002|RG-006", 2, 6),
    ),
    ({"balance_before": None}, ("REJECTED", "RG-008", 1, 8)),
    (ALL_NULL_FIELDS, ("REJECTED", "RG-001", 1, 1)),
]


@pytest.mark.parametrize("rule_id", RULE_CASES)
def test_rule_flags_only_violating_rows_with_expected_message(spark, rule_id):
    overrides, messages = zip(*RULE_CASES[rule_id])
    actual = values(
        screen(text_transactions(spark, *overrides), rule_id), "ingest_seq", "message"
    )
    assert actual == [(i, message) for i, message in enumerate(messages) if message]


def test_severity_short_circuits_chain_and_action_determines_status(spark):
    overrides, verdicts = zip(*STATUS_CASES)
    results_df = validate_alone(text_transactions(spark, *overrides))
    assert values(results_df, *VERDICT_COLUMNS) == list(verdicts)
    violated_rules = [
        "|".join(v["rule_id"] for v in violations)
        for violations in values(results_df, "violations")
    ]
    assert violated_rules == [verdict[1] for verdict in verdicts]


def test_supplied_total_overrides_amount_even_when_zero(spark):
    df = transactions(spark, *[{"amount": 6e4}] * 3, {})
    total_col = F.expr("array(0D, NULL, double('nan'), 50001D)[ingest_seq]")
    results_df = validate_alone(
        df.withColumn("total", total_col), supplied_total="total"
    )
    assert values(results_df, "violated_rules") == ["", "RG-002", "RG-002", "RG-002"]


def test_running_totals(any_session):
    def make_row(day_and_time, amount, account_id="a"):
        timestamp = day_and_time and utc(f"2025-03-{day_and_time}")
        return {"timestamp": timestamp, "amount": amount, "account_id": account_id}

    cases = [
        (make_row("04T10:00", 200.0), 500),
        (make_row("04T09:00", 300.0), 300),
        (make_row("04T11:00", -50.0), 500),
        (make_row("04T11:00", float("nan")), 500),
        (make_row("04T11:00", 0.01), 500.01),
        (make_row("05T00:00", 7.0), 7),
        (make_row(None, 40.0), 40),
        (make_row(None, 40.0), 40),
        (make_row("04T10:00", 30.0, None), 30),
        (make_row("04T10:00", 30.0, None), 60),
        (make_row("04T10:00", 30.0, ""), 30),
    ]
    overrides, expected_totals = zip(*cases)
    totals_df = daily_running_total(transactions(any_session, *overrides))
    assert values(totals_df, "daily_accumulated_usd") == list(expected_totals)


def test_disabled_rules_are_neither_applied_nor_counted(spark):
    df = transactions(
        spark, {"amount": None}, {"currency": "XXX", "country_code": "CU"}
    )
    results_df = validate(df, SHIPPED.without("RG-001", "RG-004", "RG-099"))
    expected = [("REJECTED", "RG-008", 1, 6), ("REVIEW", "RG-005", 1, 6)]
    assert values(results_df, *VERDICT_COLUMNS) == expected
    no_rules_df = validate(df, SHIPPED.without(*RULE_CASES))
    assert values(no_rules_df, *VERDICT_COLUMNS) == [("APPROVED", "", 0, 0)] * 2


def test_messages_use_active_policy_values(spark):
    policy = replace(SHIPPED, daily_limit_usd=100, allowed_currencies=("chf", "AUD"))
    (violations,) = values(validate(transactions(spark, {}), policy), "violations")
    assert [violation["message"] for violation in violations] == [
        "Daily limit exceeded: $240 of $100 allowed",
        "Currency 'USD' is not in the approved catalog ['AUD', 'CHF']",
    ]


def test_extra_columns_pass_through_and_missing_columns_are_treated_as_null(spark):
    df = spark.sql(
        "SELECT 1L AS ingest_seq, ' 5 ' AS amount, 'x' AS `a.b`, 'USD' AS Currency"
    )
    results_df = validate(df, reasons=False)
    assert results_df.columns == [*df.columns, *VERDICT_COLUMNS]
    assert tuple(results_df.first()) == (
        1,
        " 5 ",
        "x",
        "USD",
        "REJECTED",
        "RG-004",
        1,
        4,
    )


def test_columns_of_any_type_are_normalized_without_error(spark):
    df = spark.sql("""
        SELECT 7 AS account_id, 12.50 AS amount, TIMESTAMP_NTZ '2025-03-09 02:30:00' AS timestamp,
            22.0D AS account_age_days, array(1) AS daily_tx_count, true AS balance_before,
            1 AS is_flagged, float('nan') AS currency, 0 AS ingest_seq""")
    expected = ("7", 12.5, utc("2025-03-09T02:30"), 22, None, None, True, None, 0)
    assert values(normalize(df), *df.columns) == [expected]
    assert values(validate(df), "violated_rules") == ["RG-004"]


def test_custom_rules_run_in_order_short_circuit_and_set_status(spark):
    @F.pandas_udf("boolean")
    def is_on_watchlist(account_ids: pd.Series) -> pd.Series:
        return account_ids == "watched"

    on_watchlist = is_on_watchlist("account_id")
    watchlist_rule = Rule(
        "W-1", Severity.CRITICAL, Action.REVIEW, on_watchlist, "On the watch list"
    )
    message = F.format_string("Day at %.0f", DAY_TOTAL)
    repeat_condition = f"{DAY_TOTAL} > {typed('amount')}"
    repeat_rule = Rule(
        "W-2", Severity.LOW, Action.REJECT, repeat_condition, message, "amount"
    )
    policy = SHIPPED.with_rule(watchlist_rule, position=2).with_rule(repeat_rule)
    df = transactions(spark, {}, {}, {"account_id": "watched", "currency": None})
    results_df = validate(df, policy)
    assert values(results_df, *VERDICT_COLUMNS) == [
        ("APPROVED", "", 0, 10),
        ("REJECTED", "W-2", 1, 10),
        ("REVIEW", "W-1", 1, 2),
    ]
    assert values(results_df, "violations")[1:] == [
        [
            {
                "rule_id": "W-2",
                "severity": "BAJA",
                "message": "Day at 480",
                "field": "amount",
            }
        ],
        [
            {
                "rule_id": "W-1",
                "severity": "CRITICA",
                "message": "On the watch list",
                "field": None,
            }
        ],
    ]


def test_chain_accepts_max_rules_and_rejects_more(spark):
    policy, df = SHIPPED, transactions(spark, {})
    for i in range(9, MAX_RULES + 1):
        policy = policy.with_rule(
            Rule(f"X{i}", "CRITICA", "REVIEW", f"{i} = {MAX_RULES}", "last")
        )
    assert values(validate(df, policy), *VERDICT_COLUMNS) == [("REVIEW", "X63", 1, 63)]
    with pytest.raises(ValueError, match="at most"):
        validate(
            df, policy.with_rule(Rule("Y", "BAJA", "REVIEW", "true", "one too many"))
        )


def test_duplicate_invalid_or_unknown_rule_ids_raise(spark):
    df = transactions(spark, {})
    with pytest.raises(ValueError, match="already has"):
        validate(
            df, SHIPPED.with_rule(Rule("RG-001", "BAJA", "REVIEW", "true", "again"))
        )
    with pytest.raises(ValueError, match="free of"):
        Rule("A|B", "BAJA", "REVIEW", "true", "ambiguous")
    with pytest.raises(ValueError, match="unknown rule"):
        screen(df, "RG-099")
