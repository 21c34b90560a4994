"""Profiling queries for the transaction history: data quality, amounts, volume and accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import publish
from ledgersieve.jobs.batch import validate_table
from ledgersieve.operators import amounts, audits, profiling
from ledgersieve.plans.inputs import history, output, read_raw_feed, results


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and account count of the transaction history."""
    return profiling.dataset_overview(history(spark, data_dir))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, null count and exact distinct count."""
    return profiling.profile_columns(history(spark, data_dir))


def column_quality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count and approximate distinct count."""
    profile_df = profiling.profile_columns(history(spark, data_dir), exact=False)
    return profile_df.select("column_name", "n_null", "n_distinct")


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, upper percentiles and maximum of the amounts."""
    return amounts.amount_percentiles(history(spark, data_dir))


def amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five amount percentiles in a single pass."""
    return amounts.estimate_amount_percentiles(history(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts outside the interquartile range (IQR) fences."""
    return amounts.amount_outliers(history(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the amounts with 60 equal-width bins."""
    return amounts.compute_amount_histogram(history(spark, data_dir))


def amount_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the amounts per transaction type."""
    return amounts.compute_box_stats_by_type(history(spark, data_dir))


def amount_box_by_type_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles per transaction type and count the resulting outliers."""
    return amounts.estimate_box_stats_by_type(history(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per UTC hour of the day."""
    return profiling.hourly_volume(history(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily transaction count for each day of the week."""
    return profiling.weekday_volume(history(spark, data_dir))


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's volume, amounts, rejections, reviews, fraud labels and age."""
    return profiling.account_risk_profile(results(spark, data_dir))


def top_risky_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the highest rejection rate."""
    return profiling.top_risky_accounts(account_risk_profile(spark, data_dir))


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and rejected account counts per day and trailing week."""
    return profiling.estimate_active_accounts(results(spark, data_dir))


def schema_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per raw feed field, with the most common invalid value."""
    return audits.count_schema_problems(read_raw_feed(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and summarize how their records differ."""
    return audits.find_duplicate_transactions(results(spark, data_dir))


def daily_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account-days where the supplied transaction count differs from the observed count."""
    return audits.reconcile_daily_counts(history(spark, data_dir))


def publish_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the validation results, publish every analysis table, and return the key metrics."""
    transactions_df = history(spark, data_dir)
    run = validate_table(transactions_df, output(spark, "results"))
    published = publish.publish_analysis(
        transactions_df, run.results, output(spark, "analysis")
    )
    return publish.get_key_metrics(published)
