"""Fraud scoring queries. The model is trained with the last seven days held out."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.fraud import evaluation, features
from ledgersieve.fraud.model import Scorecard
from ledgersieve.operators.period import Period
from ledgersieve.plans.inputs import history, output, load_recent_results, results


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate fraud features for each transaction."""
    return features.build_fraud_features(history(spark, data_dir))


def rule_fraud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's individual effect on fraud as an odds ratio."""
    return evaluation.estimate_rule_odds_ratios(results(spark, data_dir))


def fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction in the last seven days."""
    transactions_df = history(spark, data_dir)
    holdout = Period.up_to_latest(transactions_df)
    scored_df = _round_trip_scorecard(holdout.before(transactions_df)).score(
        holdout.rows(transactions_df)
    )
    return scored_df.select("ingest_seq", "is_flagged", "score")


def fraud_score_vs_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud detected by the model and by the rules at the same alert volume."""
    return evaluation.compare_scores_to_rules(_score_results(spark, data_dir))


def fraud_score_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven days with each day's top-scoring approvals escalated to review."""
    return evaluation.escalate_top_scores(_score_results(spark, data_dir)).selectExpr(
        "ingest_seq",
        "tx_date",
        "validation_status AS rule_status",
        "score",
        "final_status",
    )


def _round_trip_scorecard(train_df: DataFrame) -> Scorecard:
    spark = train_df.sparkSession
    path = output(spark, "scorecard")
    Scorecard.train(train_df).save(spark, path)
    return Scorecard.load(spark, path)


def _score_results(spark: SparkSession, data_dir: str) -> DataFrame:
    results_df, holdout = load_recent_results(spark, data_dir)
    scored_df = _round_trip_scorecard(holdout.before(history(spark, data_dir))).score(
        holdout.rows(results_df)
    )
    return scored_df.select(
        "ingest_seq", "timestamp", "is_flagged", "validation_status", "score"
    )
