"""The fraud scorecard: training, saving, loading and scoring.

The model is a logistic regression on binned features. Each bin has a weight, and the weights sum
to the log odds of fraud. Merchant category has unbounded cardinality, so its weights are a lookup
table that Spark computes and joins. Features depend only on the transaction itself, so scoring
works on both batch tables and streaming micro-batches.
"""

import json
import math
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.fraud import logistic
from ledgersieve.fraud.features import build_risk_indicators
from ledgersieve.functions.sql import extend, literal, named, quoted
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.skew import join_lookup_table
from ledgersieve.storage import Location, materialize

# Pseudocount added to each class's observed and expected counts. Shrinks category weights toward 0.
_CATEGORY_PRIOR = 10

# Regularize the shared weights (indicator count and amount trend) weakly and the per-bin weights
# strongly, so the model stays simple instead of overfitting when labels are scarce.
_SHARED_PENALTY = 0.1
_LEVEL_PENALTY = 10.0

_CATEGORY = f"lower({typed('merchant_category')})"
_AMOUNT = typed("amount")
_LABEL = typed("is_flagged")
_CATEGORY_WEIGHTS_SCHEMA = "category string, weight double"


@dataclass(frozen=True)
class Scorecard:
    """Logistic fraud model with an intercept, per-bin feature weights and category weights."""

    intercept: float
    weights: dict[str, dict[str, float]]
    categories: DataFrame = field(compare=False)

    @classmethod
    def train(cls, transactions: DataFrame) -> Self:
        """Train on the labelled rows. The score is constant unless both classes are present."""
        df = with_typed_values(transactions).where(f"{_LABEL} IS NOT NULL")
        bin_exprs = _feature_bin_exprs()
        counts = logistic.count_labels(
            df.select(*named(**bin_exprs, is_flagged=_LABEL)), [*bin_exprs]
        )
        if not logistic.has_both_labels(counts):
            n_flagged = counts["flagged"].sum()
            n_labelled = counts["labelled"].sum()
            empty_df = df.sparkSession.createDataFrame([], _CATEGORY_WEIGHTS_SCHEMA)
            return cls(
                math.log((n_flagged + 1) / (n_labelled - n_flagged + 1)), {}, empty_df
            )
        intercept, weights = _fit_bin_weights(counts, list(bin_exprs))
        baseline_df = _with_score(
            extend(df, __category_weight="0D"), intercept, weights
        )
        return cls(
            intercept, weights, materialize(_compute_category_weights(baseline_df))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorecard written by ``save``."""
        params = json.loads(Location(spark, f"{path}/traits.json").read_text())
        categories = spark.read.schema(_CATEGORY_WEIGHTS_SCHEMA).parquet(
            f"{path}/categories"
        )
        return cls(**params, categories=categories)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new folder: category weights as Parquet, other parameters as auditable JSON."""
        self.categories.write.parquet(f"{path}/categories")
        params = {"intercept": self.intercept, "weights": self.weights}
        Location(spark, f"{path}/traits.json").create(
            json.dumps(params, indent=2).encode()
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``score``, the probability of fraud. It is never null and does not use the label."""
        df = extend(with_typed_values(transactions), __category=_CATEGORY)
        lookup_df = self.categories.toDF("__category", "__category_weight")
        df = join_lookup_table(
            df, lookup_df, ["__category"], [typed("timestamp"), _AMOUNT], "left"
        )
        scored_df = _with_score(df, self.intercept, self.weights)
        return scored_df.selectExpr(
            *map(quoted, transactions.columns), "__score AS score"
        )


def _with_score(
    df: DataFrame, intercept: float, weights: dict[str, dict[str, float]]
) -> DataFrame:
    """Add ``__score`` to a DataFrame that has typed values and ``__category_weight``."""
    bin_exprs = _feature_bin_exprs()
    log_odds = [literal(intercept), "coalesce(__category_weight, 0)"]
    for feature, bin_weights in weights.items():
        map_args = ", ".join(
            f"{literal(int(bin_id))}, {literal(w)}" for bin_id, w in bin_weights.items()
        )
        log_odds.append(
            f"coalesce(try_element_at(map({map_args}), __level_{feature}), 0)"
        )
    binned_df = extend(
        df, **{f"__level_{feature}": bin_exprs[feature] for feature in weights}
    )
    return extend(binned_df, __score=f"1 / (1 + exp(-({' + '.join(log_odds)})))")


def _compute_category_weights(scored_df: DataFrame) -> DataFrame:
    """Compute each category's smoothed log ratio of observed to predicted fraud odds."""

    def log_ratio(observed: str, expected: str) -> str:
        return f"ln((count_if({observed}) + {_CATEGORY_PRIOR}) / (sum({expected}) + {_CATEGORY_PRIOR}))"

    weight = (
        f"{log_ratio(_LABEL, '__score')} - {log_ratio(f'NOT {_LABEL}', '1 - __score')}"
    )
    return scored_df.groupBy(*named(category=_CATEGORY)).agg(
        *named(weight=f"round({weight}, 8)")
    )


def _feature_bin_exprs() -> dict[str, str]:
    """Return SQL for each feature's bin index, a small non-null integer."""
    flags = {
        **build_risk_indicators(),
        "new_account": f"{typed('account_age_days')} < 30",
        "beyond_balance": f"{_AMOUNT} > {typed('balance_before')}",
    }
    return {
        **{name: f"IF({condition}, 1L, 0L)" for name, condition in flags.items()},
        "amount_band": f"floor(2 * log10(least(greatest({_AMOUNT}, 1), 1e6)))",
        "count_band": f"floor(log2(least(greatest({typed('daily_tx_count')}, 1), 256)) / 2)",
    }


def _fit_bin_weights(
    counts: pd.DataFrame, features: list[str]
) -> tuple[float, dict[str, dict[str, float]]]:
    """Fit per-bin weights and two shared weights, then combine them into one weight per bin."""
    bins = [
        (feature, bin_id)
        for feature in features
        for bin_id in sorted(set(counts[feature]))
    ]
    one_hot = np.column_stack([counts[feature] == bin_id for feature, bin_id in bins])

    # Each basis column gives one coefficient's contribution to every bin's weight.
    indicators = build_risk_indicators()
    indicator_count = [
        bin_id if feature in indicators else 0 for feature, bin_id in bins
    ]
    amount_trend = [
        bin_id if feature == "amount_band" else 0 for feature, bin_id in bins
    ]
    basis = np.column_stack([indicator_count, amount_trend, np.identity(len(bins))])
    penalties = [_SHARED_PENALTY, _SHARED_PENALTY] + [_LEVEL_PENALTY] * len(bins)
    intercept, coefficients = logistic.fit(one_hot @ basis, counts, penalties)

    weights = {feature: {} for feature in features}
    for (feature, bin_id), weight in zip(
        bins, (basis @ coefficients).tolist(), strict=True
    ):
        weights[feature][str(bin_id)] = weight
    return intercept, weights
