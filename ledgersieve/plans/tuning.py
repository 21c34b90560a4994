"""Rule tuning queries: effectiveness metrics and what-if analysis."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import calibration, effectiveness, versions, what_if
from ledgersieve.operators.accepted_only import validate_accepted_only
from ledgersieve.operators.policy_audit import diff_policy_versions
from ledgersieve.plans.house_rules import STRUCTURING, structuring
from ledgersieve.plans.inputs import history, read_policy_table, results
from ledgersieve.sources.policies import load_policy, load_policy_versions


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each validation status."""
    return effectiveness.status_summary(_load_outcome_counts(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported violations of each rule."""
    return effectiveness.count_rule_violations(_load_outcome_counts(spark, data_dir))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one boolean violation flag per rule for each transaction."""
    flags_df = effectiveness.with_rule_flags(results(spark, data_dir))
    return flags_df.select(
        "ingest_seq", "transaction_id", *effectiveness.get_flag_column_names().values()
    )


def rule_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation between rule violations."""
    return effectiveness.compute_rule_correlation(_load_outcome_counts(spark, data_dir))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a transaction that violates one rule also violates another."""
    return effectiveness.compute_rule_cooccurrence(
        _load_outcome_counts(spark, data_dir)
    )


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of rule decisions against the fraud label."""
    return effectiveness.detection_metrics(_load_outcome_counts(spark, data_dir))


def fraud_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labelled fraud rate of each status with the base rate."""
    return effectiveness.fraud_rate_by_status(_load_outcome_counts(spark, data_dir))


def rule_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's lift over the base rate of labelled fraud."""
    return effectiveness.rule_fraud_lift(_load_outcome_counts(spark, data_dir))


def short_circuit_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's violations masked by short-circuiting on an earlier critical rule."""
    return what_if.measure_short_circuit_bias(history(spark, data_dir))


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute validation statuses with each rule disabled in turn."""
    return what_if.run_rule_ablation(history(spark, data_dir))


def risk_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the high-frequency new account, high-risk country and unapproved currency cohorts."""
    return what_if.profile_risk_cohorts(history(spark, data_dir))


def online_batch_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare online decisions, with and without daily totals, against batch decisions."""
    return what_if.compare_online_and_batch(history(spark, data_dir))


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status changes each stored policy would cause, by count and amount."""
    policy_versions = load_policy_versions(read_policy_table(spark, data_dir))
    return versions.compare_policies(history(spark, data_dir), policy_versions)


def daily_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violations, affected accounts and the rejection rate at 50 candidate daily limits."""
    return calibration.sweep_daily_limits(history(spark, data_dir))


def calibrate_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest daily limit that meets each of five target rejection rates."""
    return calibration.calibrate_daily_limit(history(spark, data_dir))


def segmented_daily_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a daily limit for each account age segment."""
    return calibration.compute_segmented_daily_limits(history(spark, data_dir))


def history_based_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each account-day against a limit derived from the account's previous four weeks."""
    return calibration.evaluate_history_based_limits(history(spark, data_dir))


def accepted_only_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history, counting only accepted transactions toward the daily limit."""
    results_df = validate_accepted_only(history(spark, data_dir))
    return results_df.drop("violation_count", "rules_evaluated")


def policy_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings each policy version changed, with old and new values and change time."""
    return diff_policy_versions(read_policy_table(spark, data_dir))


def custom_rule_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the structuring rule with each policy in ``trials`` and report new rejections."""
    trial_policies = {}
    for policy_file in sorted(
        (resources.files(__package__) / "trials").iterdir(), key=str
    ):
        with resources.as_file(policy_file) as path:
            policy = load_policy(str(path)).with_configured_rule(
                STRUCTURING, structuring
            )
        trial_policies[policy_file.name.removesuffix(".yaml")] = policy
    return versions.backtest_rule(history(spark, data_dir), STRUCTURING, trial_policies)


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.count_outcomes(results(spark, data_dir))
