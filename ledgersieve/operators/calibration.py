"""Daily limit calibration: sweeps, target rejection rates, and limits by segment or history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import clock, money
from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.operators.chain import RuleChain
from ledgersieve.operators.order_statistics import get_values_at_ranks
from ledgersieve.operators.rules import DAILY_LIMIT
from ledgersieve.operators.totals import DAY_TOTAL, with_day_total
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER
from ledgersieve.sizing import stage_for_reuse
from ledgersieve.storage import materialize

_MATURE_AGE_DAYS = 365


def sweep_daily_limits(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    *,
    step: int = 10_000,
    steps: int = 50,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Compute violations, affected accounts and the rejection rate for each candidate limit.

    Candidates are multiples of ``step``. The rules are evaluated once, and each row is reduced to
    the number of candidate limits it exceeds.
    """
    num_exceeded = (
        f"greatest(ceil(least({DAY_TOTAL} / {step:d}, {steps + 1:d})) - 1, 0)"
    )
    per_account = (
        _evaluate_without_daily_limit(transactions, policy, order)
        .groupBy("account_id", *named(exceeds=f"IF(reached, {num_exceeded}, 0)"))
        .agg(*named(n="count(*)", lost="count_if(rejected_anyway)"))
    )
    is_highest = "account_id IS NOT NULL AND exceeds = max(exceeds) OVER (PARTITION BY account_id)"
    buckets = (
        extend(per_account, highest=is_highest)
        .groupBy("exceeds")
        .agg(*named(n="sum(n)", lost="sum(lost)", accounts="count_if(highest)"))
        .union(transactions.sparkSession.sql("SELECT 0L, 0L, 0L, 0L"))
    )
    rejected_count = "sum(IF(exceeds >= k, n, lost))"
    return (
        extend(buckets, k=f"explode(sequence(1L, {steps:d}))")
        .groupBy(*named(daily_limit=f"k * {step:d}"))
        .agg(
            *named(
                violations="sum(IF(exceeds >= k, n, 0))",
                accounts="sum(IF(exceeds >= k, accounts, 0))",
                rejected=rejected_count,
                rejection_rate=f"try_divide({rejected_count}, sum(n))",
            )
        )
    )


def calibrate_daily_limit(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    *,
    targets: Sequence[int] = (10, 15, 20, 25, 30),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Find the lowest integer limit that rejects at most each target percentage, or null if none.

    Each row has a minimum limit required to pass, which is infinite if another rule rejects it.
    The result is an order statistic of those values, so no search over limits is needed.
    ``floor_rejected`` counts the rows that are rejected regardless of the limit.
    """
    if not all(0 <= target < 100 for target in targets):
        raise ValueError(f"targets must be percentages below 100, got {targets}")
    min_limit = f"CASE WHEN rejected_anyway THEN double('inf') WHEN reached THEN ceil({DAY_TOTAL}) END"
    rows = _evaluate_without_daily_limit(transactions, policy, order)
    required_limits = materialize(
        rows.select(*named(value=f"coalesce({min_limit}, 0)"))
    )
    min_rejected = required_limits.selectExpr(
        "count_if(value = double('inf'))"
    ).scalar()
    ranks = {f"need_{target}": f"n - 1 - {target:d} * n DIV 100" for target in targets}
    quantiles = get_values_at_ranks(required_limits, [], **ranks).withColumn(
        "floor_rejected", min_rejected
    )
    stack_args = ", ".join(
        f"{target:d}, need_{target}, need_{target}_through" for target in targets
    )
    stack_expr = f"stack({len(targets)}, {stack_args}) AS (target_pct, need, passing)"
    is_attainable = f"coalesce(need, 0) < {literal(2.0**63)}"
    return quantiles.selectExpr("n", "floor_rejected", stack_expr).select(
        "target_pct",
        *named(
            daily_limit=f"IF({is_attainable}, bigint(coalesce(need, 0)), NULL)",
            rejected=f"IF({is_attainable}, n - coalesce(passing, 0), NULL)",
        ),
        "floor_rejected",
    )


def compute_segmented_daily_limits(
    transactions: DataFrame, policy: Policy = SHIPPED, coverage_pct: int = 95
) -> DataFrame:
    """Propose a limit per account age band that covers ``coverage_pct`` percent of account-days."""
    age_band = f"""CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age < {literal(policy.new_account_max_age_days)} THEN 'new'
        WHEN age < {_MATURE_AGE_DAYS} THEN 'established'
        ELSE 'mature'
    END"""
    select_cols = named(age_band=age_band, value=money.value("total"))
    account_days = stage_for_reuse(
        _aggregate_account_days(transactions).select(*select_cols)
    )
    rank = f"({coverage_pct:d} * n + 99) DIV 100 - 1"
    proposed_limits = get_values_at_ranks(
        account_days, ["age_band"], proposed_limit=rank
    )
    over_flat_count = f"count_if(value > {literal(float(policy.daily_limit_usd))})"
    baseline = account_days.groupBy("age_band").agg(*named(over_flat=over_flat_count))
    return proposed_limits.join(baseline, "age_band").selectExpr(
        "age_band",
        "n AS account_days",
        "proposed_limit",
        "over_flat",
        "n - proposed_limit_through AS over_proposed",
    )


def evaluate_history_based_limits(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    *,
    lookback_days: int = 28,
    min_history_days: int = 5,
    multiplier: int = 3,
) -> DataFrame:
    """Check each account's daily total against a multiple of its trailing daily mean.

    Accounts with too few active days in the lookback window fall back to the policy's flat limit.
    """
    # The window runs over account-days, so even the busiest account has only one row per date.
    lookback_window = (
        "OVER (PARTITION BY account_id ORDER BY unix_date(tx_date) "
        f"RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"
    )
    account_days = extend(
        _aggregate_account_days(transactions),
        history_days=f"int(count(*) {lookback_window})",
        past=money.sum_money("total", lookback_window),
    )
    has_history = f"history_days >= {max(min_history_days, 1):d}"
    mean = f"{money.value('past')} / history_days"
    flat_limit = literal(float(policy.daily_limit_usd))
    limits = extend(
        account_days,
        day_total=money.value("total"),
        daily_limit=f"IF({has_history}, {multiplier:d} * {mean}, {flat_limit})",
    )
    day_total = money.as_decimal("total")
    past_total = money.as_decimal("past")
    exact_check = f"IF({has_history}, {day_total} * history_days > {past_total} * {multiplier:d}, NULL)"
    is_exceeded = f"coalesce({exact_check}, day_total > daily_limit)"
    output_cols = ("account_id", "tx_date", "day_total", "history_days", "daily_limit")
    return limits.select(*output_cols, *named(exceeded=is_exceeded))


def _evaluate_without_daily_limit(
    transactions: DataFrame, policy: Policy, order: Sequence[str]
) -> DataFrame:
    """Evaluate all other rules, adding the daily total, ``reached`` and ``rejected_anyway``.

    ``reached`` is true if the chain does not short-circuit before the daily limit rule.
    """
    chain = RuleChain(policy.without(DAILY_LIMIT), transactions)
    return extend(
        chain.judged(with_day_total(chain.screened(), order)),
        reached=chain.has(DAILY_LIMIT, chain.reached()),
        rejected_anyway=f"{chain.status()} = 'REJECTED'",
    )


def _aggregate_account_days(transactions: DataFrame) -> DataFrame:
    total = money.total(money.finite_positive_or_zero("amount"))
    return (
        transactions.where("account_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("account_id", *named(tx_date=clock.utc_date("timestamp")))
        .agg(*named(total=total, age="max(account_age_days)"))
    )
