"""Rule co-occurrence, correlation and fraud detection metrics.

These metrics depend only on a row's status, violated rules and fraud label. ``count_outcomes``
pre-aggregates results of any size to a few hundred combinations of the three, and the metrics are
computed from those counts. Unlabelled rows count as neither fraudulent nor legitimate.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.ratios import percent_half_even
from ledgersieve.functions.sql import array_of, extend, is_in, literal, named
from ledgersieve.operators.rules import build_rules
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import STATUSES

# Statuses treated as a positive prediction under each definition.
POSITIVE_STATUSES = {"strict": ("REJECTED",), "loose": ("REJECTED", "REVIEW")}


def is_rule_reported(rule_id: str) -> str:
    """Build a SQL predicate for an exact match of the ``rule_id`` expression in ``violated_rules``."""
    delimited_rules = "concat('|', violated_rules, '|')"
    delimited_id = f"concat('|', {rule_id}, '|')"
    return f"coalesce(contains({delimited_rules}, {delimited_id}), false)"


def get_flag_column_names(policy: Policy = SHIPPED) -> dict[str, str]:
    """Map each rule ID to its flag column name, such as ``rg_001`` for RG-001."""
    return {rule_id: rule_id.lower().replace("-", "_") for rule_id in _ids(policy)}


def with_rule_flags(results: DataFrame, policy: Policy = SHIPPED) -> DataFrame:
    """Add a boolean column per rule indicating whether the row reports a violation of it."""
    flags = {
        flag: is_rule_reported(literal(rule_id))
        for rule_id, flag in get_flag_column_names(policy).items()
    }
    return extend(results, **flags)


def count_outcomes(results: DataFrame) -> DataFrame:
    """Count results as ``n`` by status, violated rules and fraud label."""
    group_cols = ("validation_status", "violated_rules", "is_flagged")
    return results.groupBy(*group_cols).agg(*named(n="count(*)"))


def status_summary(outcome_counts: DataFrame) -> DataFrame:
    """Return the count and percentage of each of the four statuses, including zero counts."""
    stack_args = ", ".join(
        f"'{s}', {_count_if_sql(f'validation_status = {literal(s)}')}" for s in STATUSES
    )
    stack_expr = f"stack({len(STATUSES)}, {stack_args}) AS (validation_status, n)"
    per_status = outcome_counts.selectExpr(
        stack_expr, f"{_count_if_sql('true')} AS total"
    )
    return per_status.selectExpr(
        "validation_status", "n", "try_divide(100 * n, total) AS pct", "total"
    )


def count_rule_violations(
    outcome_counts: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Return each rule's severity and violation count, including zero counts."""
    rules = build_rules(policy)
    stack_args = ", ".join(
        f"{literal(rule.rule_id)}, '{rule.severity}', {_count_if_sql(is_rule_reported(literal(rule.rule_id)))}"
        for rule in rules
    )
    return outcome_counts.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule_id, severity, violations)"
    )


def compute_rule_cooccurrence(
    outcome_counts: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Count co-occurrences per ordered rule pair, also as a percentage of the first rule's rows."""
    pct_cols = named(pct_of_a="try_divide(100 * n_both, n_a)")
    return (
        _count_rule_pairs(outcome_counts, policy)
        .where("rule_a != rule_b")
        .select("rule_a", "rule_b", "n_both", "n_a", *pct_cols)
    )


def compute_rule_correlation(
    outcome_counts: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Compute the phi coefficient for each ordered pair of rules reported at least once."""
    # Use decimals: products of counts can overflow 64 bits, and their difference must be exact.
    covariance = (
        "double(CAST(n AS decimal(18, 0)) * n_both - CAST(n_a AS decimal(18, 0)) * n_b)"
    )
    denominator = "sqrt((double(n_a) * (n - n_a)) * (double(n_b) * (n - n_b)))"
    return (
        _count_rule_pairs(outcome_counts, policy)
        .where("n_a > 0 AND n_b > 0")
        .selectExpr(
            "rule_a", "rule_b", f"try_divide({covariance}, {denominator}) AS phi"
        )
    )


def detection_metrics(outcome_counts: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 against the fraud label.

    Ratios with a zero denominator are reported as 0.
    """
    stack_rows = []
    for definition, statuses in POSITIVE_STATUSES.items():
        is_positive = is_in("validation_status", statuses)
        conditions = (
            f"{is_positive} AND is_flagged",
            f"{is_positive} AND NOT is_flagged",
            f"NOT {is_positive} AND is_flagged",
            f"NOT {is_positive} AND NOT is_flagged",
        )
        stack_rows.append(
            ", ".join([literal(definition), *map(_count_if_sql, conditions)])
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (definition, tp, fp, fn, tn)"
    return extend(
        outcome_counts.selectExpr(stack_expr),
        precision="coalesce(try_divide(tp, tp + fp), 0)",
        recall="coalesce(try_divide(tp, tp + fn), 0)",
        f1="coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
    )


def fraud_rate_by_status(outcome_counts: DataFrame) -> DataFrame:
    """Compute the fraud rate of labelled rows per status, along with the overall base rate."""
    per_status = outcome_counts.groupBy("validation_status").agg(
        *named(
            labelled=_count_if_sql("is_flagged IS NOT NULL"),
            flagged=_count_if_sql("is_flagged"),
        )
    )
    return extend(
        per_status,
        fraud_pct=percent_half_even("flagged", "labelled", 2),
        base_pct=percent_half_even("sum(flagged) OVER ()", "sum(labelled) OVER ()", 2),
    )


def rule_fraud_lift(outcome_counts: DataFrame, policy: Policy = SHIPPED) -> DataFrame:
    """Compute each reported rule's lift (fraud rate / base rate) on labelled rows, highest first."""
    labelled = extend(
        outcome_counts.where("is_flagged IS NOT NULL"),
        rule_id=_explode_sql(_ids(policy)),
    )
    is_reported = is_rule_reported("rule_id")
    fraud_rate = f"try_divide({_count_if_sql(f'{is_reported} AND is_flagged')}, {_count_if_sql(is_reported)})"
    lift = (
        f"try_divide({fraud_rate}, try_divide({_count_if_sql('is_flagged')}, sum(n)))"
    )
    return (
        labelled.groupBy("rule_id")
        .agg(*named(n_tx=_count_if_sql(is_reported), fraud_rate=fraud_rate, lift=lift))
        .where("n_tx > 0")
        .orderBy(F.desc_nulls_last("lift"), "rule_id")
    )


def _count_rule_pairs(outcome_counts: DataFrame, policy: Policy) -> DataFrame:
    # A zero-count placeholder row keeps every pair in the output when the input is empty.
    placeholder = outcome_counts.sparkSession.sql(
        "SELECT '' AS violated_rules, 0L AS n"
    )
    rule_list_counts = outcome_counts.select("violated_rules", "n").union(placeholder)
    explode_rules = _explode_sql(_ids(policy))
    has_a = is_rule_reported("rule_a")
    has_b = is_rule_reported("rule_b")
    return (
        extend(extend(rule_list_counts, rule_a=explode_rules), rule_b=explode_rules)
        .groupBy("rule_a", "rule_b")
        .agg(
            *named(
                n_a=_count_if_sql(has_a),
                n_b=_count_if_sql(has_b),
                n_both=_count_if_sql(f"{has_a} AND {has_b}"),
                n="sum(n)",
            )
        )
    )


def _count_if_sql(condition: str) -> str:
    """Build a SQL aggregate that sums the outcome counts matching ``condition``."""
    return f"coalesce(sum(IF({condition}, n, 0)), 0)"


def _ids(policy: Policy) -> list[str]:
    return [rule.rule_id for rule in build_rules(policy)]


def _explode_sql(values: Iterable[str]) -> str:
    return f"explode({array_of(values)})"
