"""Compare fraud scores with the rules, escalate top scores, and estimate per-rule odds ratios."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersieve.fraud import logistic
from ledgersieve.functions import clock
from ledgersieve.functions.sql import extend, is_in, literal, named
from ledgersieve.operators.effectiveness import (
    POSITIVE_STATUSES,
    get_flag_column_names,
    with_rule_flags,
)
from ledgersieve.operators.skew import join_lookup_table, with_running_sums
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER
from ledgersieve.storage import materialize

_SCORE_ORDER = ("__negated_score", *ARRIVAL_ORDER)


def compare_scores_to_rules(scored_df: DataFrame) -> DataFrame:
    """Count the labelled fraud caught by the rules and by the model at the same alert volume."""
    labelled_df = materialize(
        scored_df.where("is_flagged IS NOT NULL").select(
            *ARRIVAL_ORDER,
            "is_flagged",
            "validation_status",
            *named(__negated_score="-score"),
        )
    )
    conditions = {
        name: is_in("validation_status", statuses)
        for name, statuses in POSITIVE_STATUSES.items()
    }
    alert_counts = labelled_df.agg(
        *named(**{n: f"count_if({sql})" for n, sql in conditions.items()})
    ).first()
    stack_args = ", ".join(
        f"{literal(name)}, count(*), count_if(is_flagged), count_if({sql}), "
        f"count_if(is_flagged AND {sql}), count_if(is_flagged AND place <= {literal(alert_counts[name])})"
        for name, sql in conditions.items()
    )
    columns = "definition, labelled, flagged, alerts, rules_caught, model_caught"
    ranked_df = with_running_sums(labelled_df, [], _SCORE_ORDER, place="1")
    return ranked_df.selectExpr(
        f"stack({len(conditions)}, {stack_args}) AS ({columns})"
    )


def escalate_top_scores(scored_df: DataFrame, percent: int = 2) -> DataFrame:
    """Escalate the highest-scoring ``percent`` of each day's approved rows to review.

    Adds ``tx_date`` and ``final_status``. Rows that the rules did not approve keep their status.
    """
    df = materialize(
        extend(scored_df, tx_date=clock.utc_date("timestamp"), __negated_score="-score")
    )
    is_approved = "validation_status = 'APPROVED'"
    quota_expr = f"({percent:d} * count_if({is_approved}) + 99) DIV 100"
    quotas_df = df.groupBy("tx_date").agg(*named(__quota=quota_expr))
    joined_df = join_lookup_table(df, quotas_df, ["tx_date"], ARRIVAL_ORDER)
    ranked_df = with_running_sums(
        joined_df, ["tx_date"], _SCORE_ORDER, __rank=f"int({is_approved})"
    )
    status_expr = (
        f"IF({is_approved} AND __rank <= __quota, 'REVIEW', validation_status)"
    )
    return extend(ranked_df, final_status=status_expr).drop(
        "__negated_score", "__quota", "__rank"
    )


def estimate_rule_odds_ratios(
    results: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Estimate each rule's fraud odds ratio, controlling for the other rules.

    The odds ratios come from a logistic model with a unit ridge penalty on the rules' weights.
    They are null unless both classes are present.
    """
    flag_columns = get_flag_column_names(policy)
    counts = logistic.count_labels(
        with_rule_flags(results, policy), list(flag_columns.values())
    )
    features = counts[list(flag_columns.values())].to_numpy("int64")
    n_labelled = counts["labelled"].to_numpy("int64")
    odds_ratios = [None] * (len(flag_columns) + 1)
    if logistic.has_both_labels(counts):
        intercept, weights = logistic.fit(features, counts, [1.0] * len(flag_columns))
        odds_ratios = [math.exp(weight) for weight in (intercept, *weights)]
    data = {
        "term": ["intercept", *flag_columns],
        "n_tx": pa.array([n_labelled.sum(), *(n_labelled @ features)], pa.int64()),
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
    }
    return results.sparkSession.createDataFrame(pa.table(data))
