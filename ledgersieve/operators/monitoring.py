"""Compliance monitoring: review queues, limit breaches, rejection rates and KYC priorities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import clock, money
from ledgersieve.functions.sql import extend, literal, named, quoted
from ledgersieve.operators import rules
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.period import ONE_DAY
from ledgersieve.operators.recent_counts import with_recent_count
from ledgersieve.operators.reports import TOLERATED_REVIEWS
from ledgersieve.operators.skew import join_lookup_table, with_running_sums
from ledgersieve.operators.totals import DAY, DAY_TOTAL, with_day_total
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER
from ledgersieve.sizing import stage_for_reuse

_TX_DATE = clock.utc_date("timestamp")


def get_review_queue(results: DataFrame) -> DataFrame:
    """Return the rows pending manual review, with their UTC date as ``tx_date``."""
    return extend(results.where("validation_status = 'REVIEW'"), tx_date=_TX_DATE)


def summarize_review_queue_by_day(queue: DataFrame) -> DataFrame:
    """Summarize the review queue per day, with counts broken down by cause."""
    country_rule = literal(rules.COUNTRY_RISK)
    hour_rule = literal(rules.UNUSUAL_HOUR)
    return queue.groupBy("tx_date").agg(
        *named(
            cases="count(*)",
            country_only=f"count_if(violated_rules = {country_rule})",
            hour_only=f"count_if(violated_rules = {hour_rule})",
            both_rules=f"count_if(violated_rules NOT IN ({country_rule}, {hour_rule}))",
            accounts="count(DISTINCT account_id)",
            total_amount=f"coalesce({money.exact_sum(money.finite_or_null('amount'))}, 0)",
        )
    )


def backtest_review_burst_alert(
    results: DataFrame,
    max_reviews: int = TOLERATED_REVIEWS,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Backtest the review alert, returning each account's peak 24-hour count and first alert time."""
    reviews = stage_for_reuse(
        get_review_queue(results).select("account_id", "timestamp", *order_by)
    )
    rolling_counts = with_recent_count(
        reviews, "load", ONE_DAY, order_by, same_instant=True
    )
    is_alert = f"load > {literal(max_reviews)}"
    return rolling_counts.groupBy("account_id").agg(
        *named(
            reviews="count(*)",
            peak_24h="max(load)",
            peak_at="min(IF(load IS NULL, NULL, struct(-load, timestamp))).timestamp",
            alert_rows=f"count_if({is_alert})",
            first_alert_at=f"min(IF({is_alert}, timestamp, NULL))",
        )
    )


def find_daily_limit_breaches(
    transactions: DataFrame, policy: Policy = SHIPPED, sequence_col: str = "ingest_seq"
) -> DataFrame:
    """Return each account-day over the daily limit, with the first transaction to exceed it.

    A ``currencies`` value above 1 means the total mixes currencies.
    """
    timestamp_col = typed("timestamp")
    timestamped = with_typed_values(transactions).where(f"{timestamp_col} IS NOT NULL")
    running_totals = with_day_total(timestamped, [sequence_col])
    exceeds_limit = f"{DAY_TOTAL} > {literal(float(policy.daily_limit_usd))}"
    first_breach = f"min(IF({exceeds_limit}, struct({timestamp_col} AS at, {quoted(sequence_col)} AS seq), NULL))"
    daily_stats = running_totals.groupBy("account_id", *named(tx_date=DAY)).agg(
        *named(
            day_total=f"max({DAY_TOTAL})",
            n_tx="count(*)",
            crossing_seq=f"{first_breach}.seq",
            crossing_at=f"{first_breach}.at",
            rows_over=f"count_if({exceeds_limit})",
            currencies=f"count(DISTINCT upper({typed('currency')}))",
        )
    )
    return daily_stats.where("rows_over > 0")


def monitor_daily_rejection_rate(
    results: DataFrame, baseline_days: int = 7, threshold_points: int = 5
) -> DataFrame:
    """Compare each day's rejection rate with the pooled rate of the preceding ``baseline_days``.

    ``alert`` flags a rate more than ``threshold_points`` percentage points above that baseline.
    """
    daily_counts = (
        results.where("timestamp IS NOT NULL")
        .groupBy(*named(tx_date=_TX_DATE))
        .agg(
            *named(
                n="count(*)",
                approved="count_if(validation_status = 'APPROVED')",
                review="count_if(validation_status = 'REVIEW')",
                rejected="count_if(validation_status = 'REJECTED')",
            )
        )
    )
    # An unpartitioned window is safe here: its input is one row per day, regardless of table size.
    baseline_window = (
        "OVER (ORDER BY unix_date(tx_date) "
        f"RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = extend(
        daily_counts,
        n_before=f"CAST(sum(n) {baseline_window} AS decimal(15, 0))",
        rejected_before=f"CAST(sum(rejected) {baseline_window} AS decimal(15, 0))",
    )
    # Compare rates by cross-multiplying integer counts so the threshold check is exact.
    scaled_rate_diff = "100 * (rejected * n_before - rejected_before * n)"
    return extend(
        with_baseline,
        rejection_rate="rejected / n",
        baseline_rate="double(rejected_before) / double(n_before)",
        alert=f"coalesce({scaled_rate_diff} > n * n_before * {threshold_points:d}, false)",
    ).drop("n_before", "rejected_before")


def rank_accounts_for_kyc(
    transactions: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Rank new, high-frequency accounts for enhanced KYC checks; tied accounts share a priority.

    Accounts are ranked by high-risk country transaction count, then by frequency rule violations.
    """
    is_high_frequency, is_risky_country, is_unapproved_currency = (
        rules.build_rule_conditions(
            policy, rules.FREQUENCY, rules.COUNTRY_RISK, rules.CURRENCY
        )
    )
    agg_exprs = {
        "n_tx": "count(*)",
        "busy_tx": f"count_if({is_high_frequency})",
        "risky_country_tx": f"count_if({is_risky_country})",
        "unapproved_currency_tx": f"count_if({is_unapproved_currency})",
        "first_busy_at": f"min(IF({is_high_frequency}, {typed('timestamp')}, NULL))",
    }
    accounts = stage_for_reuse(
        with_typed_values(transactions)
        .where("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*named(**agg_exprs))
        .where("busy_tx > 0")
    )
    rank_keys = ["risky_country_tx", "busy_tx"]
    tie_counts = accounts.groupBy(*rank_keys).agg(*named(tied="count(*)"))
    tie_counts = extend(
        tie_counts, descending="struct(-risky_country_tx AS risky, -busy_tx AS busy)"
    )
    priorities = with_running_sums(
        tie_counts, [], ["descending"], through="tied"
    ).select(*rank_keys, *named(priority="through - tied + 1"))
    ranked = join_lookup_table(accounts, priorities, rank_keys, ["account_id"])
    return ranked.select("account_id", "priority", *agg_exprs)
