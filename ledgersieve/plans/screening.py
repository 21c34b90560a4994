"""Screening queries for single rules, the rule chain, and alternative policies and daily totals."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs.batch import validate_table
from ledgersieve.operators import totals, validation, versions
from ledgersieve.operators.conversion import validate_with_currency_conversion
from ledgersieve.plans.house_rules import build_large_bet_rule, structuring
from ledgersieve.plans.inputs import history, output, read_policy_table, read_raw_feed
from ledgersieve.policy import SHIPPED
from ledgersieve.schema import FIELDS, VERDICT_COLUMNS
from ledgersieve.sources.policies import get_latest_version, load_policy_versions
from ledgersieve.sources.results import serialize_results
from ledgersieve.sources.tables import read_table


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed history, save the results table, and return the validation results."""
    run = validate_table(history(spark, data_dir), output(spark, "results"))
    return run.results.drop("violations_json", "processing_ms", "evaluated_at")


def validate_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's original strings with each row's validation result and violations."""
    results_df = validation.validate(read_raw_feed(spark, data_dir))
    return serialize_results(results_df).drop("processing_ms", "evaluated_at")


def daily_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's running total, partitioned by account and UTC day."""
    totals_df = totals.daily_running_total(history(spark, data_dir))
    return totals_df.select(
        "ingest_seq", "account_id", "tx_date", "daily_accumulated_usd"
    )


def rule_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows whose amount is missing, unparseable or not positive."""
    return _get_rule_violations(spark, data_dir, "RG-001")


def rule_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows where the account's daily running total exceeds the limit."""
    return _get_rule_violations(spark, data_dir, "RG-002")


def rule_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows from new accounts that exceed the transaction frequency limit."""
    return _get_rule_violations(spark, data_dir, "RG-003")


def rule_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows whose currency is missing or not approved."""
    return _get_rule_violations(spark, data_dir, "RG-004")


def rule_country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows from high-risk countries."""
    return _get_rule_violations(spark, data_dir, "RG-005")


def rule_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed debits with an insufficient or missing balance."""
    return _get_rule_violations(spark, data_dir, "RG-006")


def rule_unusual_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows with large amounts during night hours."""
    return _get_rule_violations(spark, data_dir, "RG-007")


def rule_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw feed rows with a missing required field or an invalid value."""
    return _get_rule_violations(spark, data_dir, "RG-008")


def validate_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw feed rows independently and return violations up to the first critical one."""
    results_df = validation.validate_alone(read_raw_feed(spark, data_dir))
    return results_df.select(
        "ingest_seq", "transaction_id", "violations", "rules_evaluated"
    )


def validate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw feed rows independently and return each row's status and deciding rule."""
    return validation.decisions(read_raw_feed(spark, data_dir)).select(
        "ingest_seq",
        "validation_status",
        "decided_by",
        "reject_violations",
        "review_violations",
    )


def validate_with_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history against the latest production policy."""
    version = get_latest_version(read_policy_table(spark, data_dir))
    results_df = versions.validate_with_version(history(spark, data_dir), version)
    return results_df.select("ingest_seq", "policy_id", *VERDICT_COLUMNS)


def validate_as_of_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction against the production policy in effect at its timestamp."""
    production_versions = load_policy_versions(
        read_policy_table(spark, data_dir), "production"
    )
    results_df = versions.validate_as_of(history(spark, data_dir), production_versions)
    return results_df.select("ingest_seq", "policy_id", *VERDICT_COLUMNS)


def validate_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history using daily totals supplied by an external system."""
    supplied_totals_df = read_table(spark, data_dir, "supplied_totals")
    results_df = validation.validate_with_totals(
        history(spark, data_dir), supplied_totals_df, reasons=False
    )
    return results_df.select(
        "ingest_seq", "total_used", "total_source", *VERDICT_COLUMNS
    )


def validate_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history with two custom rules added to the rule chain."""
    policy = SHIPPED.with_rule(build_large_bet_rule(), position=4).with_rule(
        structuring()
    )
    results_df = validation.validate(history(spark, data_dir), policy, reasons=False)
    return results_df.select("ingest_seq", *VERDICT_COLUMNS)


def validate_plain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history using only its twelve transaction fields, with no sequence column."""
    transactions_df = history(spark, data_dir).select(*FIELDS)
    return validation.validate(
        transactions_df, total_as="daily_accumulated_usd", reasons=False
    )


def converted_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history with daily totals converted to USD and flag status changes."""
    rates_df = read_table(spark, data_dir, "exchange_rates")
    return validate_with_currency_conversion(history(spark, data_dir), rates_df).select(
        *("ingest_seq", "usd_per_unit", "amount_usd", "daily_accumulated_usd"),
        *("validation_status", "violated_rules", "batch_status", "changed"),
    )


def _get_rule_violations(spark: SparkSession, data_dir: str, rule_id: str) -> DataFrame:
    violations_df = validation.screen(read_raw_feed(spark, data_dir), rule_id)
    return violations_df.select(
        "ingest_seq", "transaction_id", "rule_id", "severity", "message", "field"
    )
