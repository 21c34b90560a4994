"""What-if analyses: disabling a rule, disabling short-circuiting, or varying the daily totals.

Saved results omit violations after a short circuit, so these analyses start from transactions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import money
from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.operators import rules
from ledgersieve.operators.chain import HITS, RuleChain
from ledgersieve.operators.normalize import typed
from ledgersieve.operators.totals import with_arrival_total, with_day_total
from ledgersieve.operators.validation import TRANSACTION_AMOUNT
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER


def run_rule_ablation(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Disable each rule in turn and count the resulting statuses and status changes."""
    chain = RuleChain(policy, transactions)
    statuses = extend(
        _count_hit_patterns_per_rule(chain, order),
        before=chain.status(),
        after=chain.status(f"({HITS} & ~bit)"),
    )
    return statuses.groupBy(*named(disabled_rule="rule_id")).agg(
        *named(
            approved="sum(IF(after = 'APPROVED', n, 0))",
            review="sum(IF(after = 'REVIEW', n, 0))",
            rejected="sum(IF(after = 'REJECTED', n, 0))",
            changed="sum(IF(after != before, n, 0))",
        )
    )


def measure_short_circuit_bias(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Count violations per rule that go unreported when a critical rule short-circuits the chain."""
    chain = RuleChain(policy, transactions)
    count_exprs = named(
        standalone=f"sum(IF(({HITS} & bit) != 0, n, 0))",
        reported=f"sum(IF(({chain.reported()} & bit) != 0, n, 0))",
    )
    return extend(
        _count_hit_patterns_per_rule(chain, order).groupBy("rule_id").agg(*count_exprs),
        hidden="standalone - reported",
        hidden_pct="try_divide(100 * (standalone - reported), standalone)",
    )


def profile_risk_cohorts(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return size, rejection and fraud metrics for each combination of three risk flags.

    A flag is set whenever its rule matches, even if the violation is not reported.
    """
    chain = RuleChain(policy, transactions)
    risk_flags = named(
        new_busy=chain.has(rules.FREQUENCY),
        risky_country=chain.has(rules.COUNTRY_RISK),
        unapproved_currency=chain.has(rules.CURRENCY),
    )
    label = typed("is_flagged")
    metrics = named(
        n_tx="count(*)",
        accounts="count(DISTINCT account_id)",
        rejected=f"count_if({chain.status()} = 'REJECTED')",
        labelled=f"count({label})",
        fraud_rate=f"try_divide(count_if({label}), count({label}))",
    )
    return (
        chain.judged(with_day_total(chain.screened(), order))
        .groupBy(*risk_flags)
        .agg(*metrics)
    )


def compare_online_and_batch(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return row counts and total amounts by stateless, arrival-order and batch status.

    These use no daily total, a total in arrival order and a total in event-time order respectively.
    """
    chain = RuleChain(policy, transactions)
    status = chain.status()
    df = extend(
        chain.judged(with_day_total(chain.screened(), order)), batch_status=status
    )
    df = extend(chain.judged(with_arrival_total(df, order)), arrival_status=status)
    df = extend(chain.judged(df, TRANSACTION_AMOUNT), stateless_status=status)
    return df.groupBy("stateless_status", "arrival_status", "batch_status").agg(
        *named(
            n="count(*)",
            total_amount=money.exact_sum(
                money.finite_positive_or_zero(TRANSACTION_AMOUNT)
            ),
        )
    )


def _count_hit_patterns_per_rule(chain: RuleChain, order: Sequence[str]) -> DataFrame:
    """Count rows per hit bitmask as ``n``, repeated for each ``rule_id`` and its ``bit``."""
    evaluated_df = chain.judged(with_day_total(chain.screened(), order))
    # A zero-count row keeps every rule in the result when the input is empty.
    zero_count_df = evaluated_df.sparkSession.sql("SELECT 0L, 0L")
    pattern_counts = (
        evaluated_df.groupBy(HITS).agg(*named(n="count(*)")).union(zero_count_df)
    )
    rule_bits = ", ".join(
        f"{literal(rule_id)}, {literal(bit)}" for rule_id, bit in chain.bits.items()
    )
    return pattern_counts.selectExpr(
        "*", f"explode(map({rule_bits})) AS (rule_id, bit)"
    )
