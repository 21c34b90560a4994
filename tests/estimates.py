"""Checks for approximate and model-based queries, each named after its query.

Each takes the query result and a DuckDB connection to the input tables, and asserts that the
result is within its error bounds.
"""

import math

import numpy as np
import pandas as pd

from ledgersieve.plans import profiles_sql, reporting_sql, scoring_sql, tuning_sql
from ledgersieve.plans.inputs_sql import WITH_RESULTS
from tests.by_hand import ExpectedResults
from tests.support import assert_same_rows, collect_rows

# Minimum number of fraud labels required before model accuracy is checked.
ENOUGH_LABELS = 100


def column_quality_approx(result, conn):
    exact = {row[0]: row for row in conn.sql(profiles_sql.COLUMN_QUALITY).fetchall()}
    assert result["column_name"].to_pylist() == list(exact)
    for column, n_null, n_distinct in collect_rows(result):
        assert n_null == exact[column][2]
        _assert_count_is_near(n_distinct, exact[column][4])


def active_accounts_approx(result, conn):
    exact = conn.sql(
        f"""{WITH_RESULTS}
        SELECT day, count(*) FILTER (tx_date = day),
            count(DISTINCT account_id) FILTER (tx_date = day),
            count(DISTINCT account_id),
            count(DISTINCT account_id) FILTER (validation_status = 'REJECTED')
        FROM (SELECT DISTINCT tx_date AS day FROM typed)
        JOIN results ON day - tx_date BETWEEN 0 AND 6 GROUP BY 1 ORDER BY 1"""
    ).fetchall()
    for actual, expected in zip(sorted(collect_rows(result)), exact, strict=True):
        assert actual[:2] == expected[:2]
        for estimate, count in zip(actual[2:], expected[2:], strict=True):
            _assert_count_is_near(estimate, count)


def amount_percentiles_approx(result, conn):
    amounts = _load_finite_amounts(conn)["amount"]
    assert result["pct"].to_pylist() == [25, 50, 75, 90, 99]
    for percent, n, estimate in collect_rows(result):
        assert n == len(amounts)
        assert (
            estimate is None
            if amounts.empty
            else _is_within_rank_tolerance(estimate, percent, amounts)
        )


def amount_box_by_type_approx(result, conn):
    by_type = dict(
        iter(_load_finite_amounts(conn).groupby("transaction_type")["amount"])
    )
    assert sorted(result["transaction_type"].to_pylist()) == sorted(by_type)
    for tx_type, n, q1, median, q3, outliers in collect_rows(result):
        amounts, iqr_margin = by_type[tx_type], 1.5 * (q3 - q1)
        assert n == len(amounts)
        assert all(
            _is_within_rank_tolerance(q, p, amounts)
            for q, p in ((q1, 25), (median, 50), (q3, 75))
        )
        assert (
            outliers
            == (
                ~amounts.between(round(q1 - iqr_margin, 6), round(q3 + iqr_margin, 6))
            ).sum()
        )


def rule_fraud_weights(result, conn):
    rows = conn.sql(f"""
        SELECT is_flagged, true, COLUMNS('rg_')
        FROM ({tuning_sql.RULE_FLAGS}) JOIN bank_transactions USING (ingest_seq)
        WHERE is_flagged IS NOT NULL""").df().to_numpy(float)
    labels, flags = rows[:, 0], rows[:, 1:]
    assert result["term"].to_pylist() == [
        "intercept",
        *(f"RG-00{i}" for i in range(1, 9)),
    ]
    assert result["n_tx"].to_pylist() == flags.sum(axis=0).tolist()
    if len(set(labels)) < 2:
        assert result["odds_ratio"].null_count == 9
        return
    weights = np.log(result["odds_ratio"].to_numpy())
    gradient = (
        flags.T @ (1 / (1 + np.exp(-flags @ weights)) - labels) + np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-7


def fraud_score(result, conn):
    holdout = _check_and_join_holdout(result, conn)
    assert (
        holdout["is_flagged"].fillna("none").tolist()
        == holdout["label"].fillna("none").tolist()
    )


def fraud_score_escalation(result, conn):
    holdout = _check_and_join_holdout(result, conn)
    assert holdout["rule_status"].tolist() == holdout["validation_status"].tolist()
    expected = holdout["rule_status"].copy()
    for _, daily_rows in holdout[holdout["rule_status"] == "APPROVED"].groupby(
        "tx_date"
    ):
        ranked = daily_rows.sort_values(
            ["score", "ingest_seq"], ascending=[False, True]
        )
        expected[ranked.index[: math.ceil(len(daily_rows) / 50)]] = "REVIEW"
    assert holdout["final_status"].tolist() == expected.tolist()


def fraud_score_vs_rules(result, conn):
    labelled = _load_holdout(conn).dropna(subset="label")
    fraud = labelled["label"].astype(bool)
    alert_statuses = {"strict": ["REJECTED"], "loose": ["REJECTED", "REVIEW"]}
    assert result["definition"].to_pylist() == list(alert_statuses)
    for definition, *counts, model_true_positives in collect_rows(result):
        alert = labelled["validation_status"].isin(alert_statuses[definition])
        assert counts == [len(fraud), fraud.sum(), alert.sum(), (alert & fraud).sum()]
        assert model_true_positives <= min(alert.sum(), fraud.sum())
        if fraud.sum() >= ENOUGH_LABELS:
            assert model_true_positives >= 0.85 * counts[-1]


def stream_fraud_score(result, conn):
    responses = {
        response["request_id"]: response for response in ExpectedResults(conn).answers()
    }
    statuses = [
        (request_id, response["validation_status"])
        for request_id, response in responses.items()
    ]
    assert_same_rows([row[:2] for row in collect_rows(result)], statuses)
    for _, status, score in collect_rows(result):
        assert score is None if status == "ERROR" else 0 < score < 1


def compute_roc_auc(scores: pd.Series, fraud: pd.Series) -> float:
    """Return the probability that a fraud row outranks a non-fraud row, counting ties as half."""
    n_positive = fraud.sum()
    n_negative = (~fraud).sum()
    return (scores.rank()[fraud].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def _load_holdout(conn) -> pd.DataFrame:
    rows = conn.sql(f"""
        SELECT ingest_seq, validation_status, signal_count, is_flagged AS label
        FROM ({reporting_sql.TRAILING_PERIOD})
        JOIN ({scoring_sql.FRAUD_FEATURES}) USING (ingest_seq)""")
    return rows.to_arrow_table().to_pandas()


def _check_and_join_holdout(result, conn) -> pd.DataFrame:
    """Check score coverage and accuracy, and return the holdout rows joined with their scores."""
    holdout = _load_holdout(conn)
    assert sorted(result["ingest_seq"].to_pylist()) == sorted(holdout["ingest_seq"])
    scored = holdout.merge(result.to_pandas(), on="ingest_seq")
    assert scored["score"].between(0, 1).all()
    labelled = scored.dropna(subset="label")
    fraud = labelled["label"].astype(bool)
    if fraud.sum() >= ENOUGH_LABELS:
        baseline_auc = compute_roc_auc(labelled["signal_count"], fraud)
        assert compute_roc_auc(labelled["score"], fraud) >= baseline_auc
        assert 0.65 <= labelled["score"].mean() / fraud.mean() <= 1.35
    return scored


def _load_finite_amounts(conn) -> pd.DataFrame:
    return conn.sql("FROM bank_transactions WHERE isfinite(amount)").df()


def _is_within_rank_tolerance(
    estimate: float, percent: int, amounts: pd.Series
) -> bool:
    quantile, n = percent / 100, len(amounts)
    n_below = (amounts < estimate).sum()
    n_at_or_below = (amounts <= estimate).sum()
    tolerance = 0.001 * n + 1
    return (
        n_below < n_at_or_below
        and n_below <= quantile * n + tolerance
        and n_at_or_below >= quantile * n - tolerance
    )


def _assert_count_is_near(estimate: int, count: int) -> None:
    assert abs(estimate - count) <= max(2, 0.05 * count)
    assert (estimate == 0) == (count == 0)
