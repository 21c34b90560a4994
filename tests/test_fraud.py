"""Tests for fraud scorecard training, label leakage and model persistence."""

import random

import numpy as np
import pandas as pd
import pytest

from ledgersieve.fraud import logistic
from ledgersieve.fraud.evaluation import compare_scores_to_rules
from ledgersieve.fraud.features import build_fraud_features
from ledgersieve.fraud.model import Scorecard
from ledgersieve.functions.sql import extend
from ledgersieve.plans import inputs, scoring
from ledgersieve.sources.json_requests import deduplicate_requests, parse_requests
from tests.estimates import compute_roc_auc
from tests.support import create_df, collect_rows, transactions, values


def test_fit_recovers_known_weights_from_large_counts():
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    labelled = np.array([1e12, 1e9, 1e10, 1e8])
    flagged = labelled / (1 + np.exp(-(features @ [9.0, -1.5] - 7)))
    counts = pd.DataFrame({"labelled": labelled, "flagged": flagged})
    intercept, weights = logistic.fit(features, counts, [1.0, 1.0])
    assert [intercept, *weights] == pytest.approx([-7, 9, -1.5], abs=1e-5)


def test_scorecard_save_load_round_trip(spark, tmp_path):
    risky = {"merchant_category": "it's risky", "is_flagged": True}
    df = transactions(
        spark, *[risky] * 40, *[{}] * 160, dict.fromkeys(["amount", "timestamp"])
    )
    trained = Scorecard.train(df)
    trained.save(spark, str(tmp_path / "model"))
    loaded = Scorecard.load(spark, str(tmp_path / "model"))
    scores = values(loaded.score(df.drop("is_flagged")), "score")
    assert loaded == trained
    assert scores[0] > 0.5 > scores[40] > 0
    assert 0 < scores[-1] < 1


def test_rare_high_risk_category_gets_its_own_weight(spark):
    common = (
        {"merchant_category": f"c{i % 60}", "is_flagged": i < 120} for i in range(1200)
    )
    df = transactions(
        spark, *[{"merchant_category": "rare", "is_flagged": True}] * 12, *common
    )
    scores = values(Scorecard.train(df).score(df), "score")
    assert scores[0] > 2 * max(scores[12:])


@pytest.mark.parametrize("label", [True, False, None])
def test_scores_are_constant_without_both_classes(spark, label):
    df = transactions(
        spark, {"is_flagged": label}, {"is_flagged": label, "country_code": "CU"}
    )
    assert len(set(values(Scorecard.train(df).score(df), "score"))) == 1


def test_holdout_week_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    history_df = inputs.history(spark, str(data_root / "sf0.001"))
    baseline_df = scoring.fraud_score(spark, str(data_root / "sf0.001"))
    joined_df = history_df.join(
        baseline_df.select("ingest_seq", "score"), "ingest_seq", "left"
    )
    flipped_df = extend(
        joined_df, is_flagged="IF(score IS NULL, is_flagged, NOT is_flagged)"
    )
    flipped_df.write.parquet(str(tmp_path / "bank_transactions.parquet"))
    assert values(scoring.fraud_score(spark, str(tmp_path)), "score") == values(
        baseline_df, "score"
    )


def test_score_has_higher_auc_than_signal_count_on_another_feed(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    requests_df = parse_requests(
        deduplicate_requests(inputs.request_log(spark, data_dir))
    )
    scored_df = Scorecard.train(inputs.history(spark, data_dir)).score(requests_df)
    features_df = build_fraud_features(requests_df, order=["request_id"]).where(
        "is_flagged IS NOT NULL"
    )
    joined = (
        features_df.join(scored_df.select("request_id", "score"), "request_id")
        .toArrow()
        .to_pandas()
    )
    auc = {
        c: compute_roc_auc(joined[c], joined["is_flagged"])
        for c in ("score", "signal_count")
    }
    assert auc["score"] > auc["signal_count"]


def test_model_matches_rule_alert_count_and_breaks_ties_by_ingest_order(cramped):
    rng = random.Random(2)
    statuses = ["APPROVED", "APPROVED", "REVIEW", "REJECTED"]
    rows = [
        (i, rng.random() < 0.3, rng.choice(statuses), rng.randrange(3) / 3)
        for i in range(300)
    ]
    schema = (
        "ingest_seq bigint, is_flagged boolean, validation_status string, score double"
    )
    ranked = sorted(rows, key=lambda row: (-row[3], row[0]))
    for *_, alert_count, _, true_positives in collect_rows(
        compare_scores_to_rules(create_df(cramped, schema, rows))
    ):
        assert true_positives == sum(
            is_fraud for _, is_fraud, _, _ in ranked[:alert_count]
        )
