"""Validation under several policy versions at once.

Day totals do not depend on the policy, so any number of versions share one scan and one shuffle.
Their parameters are constants in the plan, and nothing is joined.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions import money
from ledgersieve.functions.clock import timestamp_literal
from ledgersieve.functions.sql import extend, let, literal, named
from ledgersieve.operators.chain import HITS, ROW_HITS, RuleChain
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.totals import DAY_TOTAL, with_day_total
from ledgersieve.operators.validation import build_results, validate
from ledgersieve.policy import SHIPPED, Policy, PolicyVersion
from ledgersieve.schema import ARRIVAL_ORDER

# Wrapping zero in a lambda makes Spark compile the conditions of all versions as many small
# methods. Whole-stage codegen would emit a single method too large for the JVM to compile.
_NO_HITS = let("zero", "0L", "zero")


def validate_with_version(
    transactions: DataFrame,
    version: PolicyVersion | None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Validate against a stored version and add its ``policy_id``; None uses the default policy."""
    policy, policy_id = (
        (version.policy, version.policy_id) if version else (SHIPPED, None)
    )
    results = validate(transactions, policy, order=order, reasons=False)
    return extend(results, policy_id=f"bigint({literal(policy_id)})")


def validate_as_of(
    transactions: DataFrame,
    versions: Sequence[PolicyVersion],
    initial: Policy = SHIPPED,
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
    reasons: bool = False,
) -> DataFrame:
    """Validate each transaction against the policy version effective at its timestamp.

    The version is recorded in ``policy_id``; ties on effective time go to the highest id. Rows
    that predate the first version or have no timestamp use ``initial``, whose added rules apply
    to every version. A policy change does not reset the daily total, which is returned as
    ``daily_accumulated_usd``.
    """
    sorted_versions = sorted(versions, key=lambda version: version.precedence)
    versions_by_start = {version.effective_from: version for version in sorted_versions}
    initial_chain = RuleChain(initial, transactions)
    chains = {
        start: _build_chain(version, initial, transactions)
        for start, version in versions_by_start.items()
    }
    policy_ids = {
        start: F.lit(version.policy_id) for start, version in versions_by_start.items()
    }

    def select_by_version(build_column: Callable[[RuleChain], Column]) -> Column:
        return _select_as_of(
            {start: build_column(chain) for start, chain in chains.items()},
            build_column(initial_chain),
        )

    screened_df = with_typed_values(transactions).withColumn(
        ROW_HITS,
        select_by_version(
            lambda chain: chain.hits(needs_day_total=False, start=_NO_HITS)
        ),
    )
    evaluated_df = _with_totals(
        screened_df, [initial_chain, *chains.values()], order
    ).withColumns(
        {
            HITS: select_by_version(
                lambda chain: chain.hits(needs_day_total=True, start=ROW_HITS)
            ),
            "__enabled": select_by_version(lambda chain: F.lit(chain.enabled)),
            "__policy_id": _select_as_of(policy_ids, F.expr("bigint(NULL)")),
        }
    )
    extra_columns = {"policy_id": "__policy_id", "daily_accumulated_usd": DAY_TOTAL}
    violations = select_by_version(RuleChain.violations) if reasons else None
    return build_results(
        initial_chain,
        evaluated_df,
        extra_columns,
        reasons=reasons,
        enabled="__enabled",
        violations=violations,
    )


def compare_policies(
    transactions: DataFrame,
    versions: Sequence[PolicyVersion],
    baseline: Policy = SHIPPED,
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return row counts and total amounts by policy version, baseline status and new status."""
    chains = [RuleChain(baseline, transactions)]
    chains += [_build_chain(version, baseline, transactions) for version in versions]
    chains_by_column = {f"__hits_{i}": chain for i, chain in enumerate(chains)}
    evaluated_df = _evaluate_chains(transactions, chains_by_column, order)
    # Pre-aggregate by the hit bitmasks of all versions before exploding to one row per version.
    pattern_counts = evaluated_df.groupBy(*chains_by_column).agg(
        *named(
            n="count(*)",
            total=money.total(money.finite_positive_or_zero(typed("amount"))),
        )
    )
    baseline_column, *version_columns = chains_by_column
    policy_ids = f"CAST(array({', '.join(literal(v.policy_id) for v in versions)}) AS array<bigint>)"
    masks = f"CAST(array({', '.join(version_columns)}) AS array<bigint>)"
    exploded_df = pattern_counts.selectExpr(
        "*", f"inline(arrays_zip({policy_ids}, {masks})) AS (policy_id, {HITS})"
    )
    statuses = named(
        baseline_status=chains[0].status(baseline_column),
        policy_status=chains[0].status(),
    )
    return exploded_df.groupBy("policy_id", *statuses).agg(
        *named(n="sum(n)", total_amount=money.value(money.sum_money("total")))
    )


def backtest_rule(
    transactions: DataFrame,
    rule_id: str,
    trials: Mapping[str, Policy],
    baseline: Policy = SHIPPED,
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Backtest a rule under each named policy, returning one row per trial even if counts are zero.

    Counts the rows that reach the rule, violate it, or are rejected by the trial but not by the
    baseline. For newly rejected rows, also counts distinct accounts and rows labelled as fraud.
    """
    baseline_chain = RuleChain(baseline, transactions)
    chains = {
        f"__hits_{i}": RuleChain(p, transactions) for i, p in enumerate(trials.values())
    }
    evaluated_df = _evaluate_chains(
        transactions, {HITS: baseline_chain, **chains}, order
    )
    count_exprs, stack_rows = {}, []
    for trial, (hits, chain) in zip(trials, chains.items(), strict=True):
        newly_rejected = f"{chain.status(hits)} = 'REJECTED' AND {baseline_chain.status()} != 'REJECTED'"
        conditions = {
            "reached": chain.has(
                rule_id, f"({chain.reached(hits)} & {literal(chain.enabled)})"
            ),
            "violations": chain.has(rule_id, chain.reported(hits)),
            "newly": newly_rejected,
            "fraud": f"{newly_rejected} AND {typed('is_flagged')}",
        }
        count_exprs |= {
            f"{hits}_{name}": f"count_if({sql})" for name, sql in conditions.items()
        }
        reached, violations, rejected, fraud = (
            f"nvl(sum({hits}_{n}), 0)" for n in conditions
        )
        accounts = f"count_if({hits}_newly > 0 AND account_id IS NOT NULL)"
        stack_rows.append(
            ", ".join([literal(trial), reached, violations, rejected, accounts, fraud])
        )
    columns = "trial, reached, violations, newly_rejected, accounts, fraud_caught"
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"
    # Pre-aggregate by account to avoid duplicating every row for each trial's distinct count.
    return (
        evaluated_df.groupBy("account_id")
        .agg(*named(**count_exprs))
        .selectExpr(stack_expr)
    )


def _evaluate_chains(
    transactions: DataFrame, chains: Mapping[str, RuleChain], order: Sequence[str]
) -> DataFrame:
    """Add each chain's hit bitmask as a column named after its key in ``chains``."""
    screened_df = with_typed_values(transactions).withColumns(
        {
            name: chain.hits(needs_day_total=False, start=_NO_HITS)
            for name, chain in chains.items()
        }
    )
    return _with_totals(screened_df, chains.values(), order).withColumns(
        {
            name: chain.hits(needs_day_total=True, start=name)
            for name, chain in chains.items()
        }
    )


def _with_totals(
    df: DataFrame, chains: Iterable[RuleChain], order: Sequence[str]
) -> DataFrame:
    """Add the daily running total and the columns that the chains' rules derive from it."""
    computed = {
        name: column for chain in chains for name, column in chain.computed.items()
    }
    return with_day_total(df, order).withColumns(computed)


def _select_as_of(columns_by_start: dict[int, Column], default: Column) -> Column:
    """Select the column with the latest start time at or before the row's timestamp."""
    case_expr = F.when(F.lit(False), None)
    for start in sorted(columns_by_start, reverse=True):
        case_expr = case_expr.when(
            F.expr(f"{typed('timestamp')} >= {timestamp_literal(start)}"),
            columns_by_start[start],
        )
    return case_expr.otherwise(default)


def _build_chain(
    version: PolicyVersion, base: Policy, transactions: DataFrame
) -> RuleChain:
    """Build a version's rule chain using the base policy's added rules.

    Chains that are evaluated together must have the same rules in the same positions.
    """
    if version.policy.added_rules not in ((), base.added_rules):
        raise ValueError(
            "added rules apply to all versions, so they belong in the base policy"
        )
    return RuleChain(
        replace(version.policy, added_rules=base.added_rules), transactions
    )
