"""Logistic regression on discrete features, in one pass over the data.

With discrete features the loss depends only on the row count and fraud count of each feature
combination, which Spark aggregates. The result is bounded by feature cardinality rather than data
size, so Newton's method can then run to full precision without rescanning the table.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgersieve.functions.sql import named

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-12


def count_labels(df: DataFrame, feature_columns: Sequence[str]) -> pd.DataFrame:
    """Count ``labelled`` and ``flagged`` rows per combination of low-cardinality features."""
    counts = (
        df.where("is_flagged IS NOT NULL")
        .groupBy(*feature_columns)
        .agg(*named(labelled="count(*)", flagged="count_if(is_flagged)"))
    )
    return (
        counts.toArrow()
        .to_pandas()
        .sort_values(list(feature_columns), ignore_index=True)
    )


def has_both_labels(counts: pd.DataFrame) -> bool:
    """Return whether both positive and negative examples are present."""
    return bool(0 < counts["flagged"].sum() < counts["labelled"].sum())


def fit(
    features: np.ndarray, counts: pd.DataFrame, penalties: Sequence[float]
) -> tuple[float, list[float]]:
    """Fit the intercept and weights that minimize log loss plus ``penalty / 2 * weight ** 2``."""
    n_labelled = counts["labelled"].to_numpy(float)
    n_flagged = counts["flagged"].to_numpy(float)
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.array([0.0, *penalties])
    weights = np.zeros(len(ridge))
    weights[0] = np.log(n_flagged.sum() / (n_labelled - n_flagged).sum())
    for _ in range(_MAX_ITERATIONS):
        probability = np.exp(-np.logaddexp(0, -(design @ weights)))
        gradient = design.T @ (n_labelled * probability - n_flagged) + ridge * weights
        hessian = (design.T * (n_labelled * probability * (1 - probability))) @ design
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        # A full Newton step can overshoot far from the minimum, so cap the log odds change at 1.
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return float(weights[0]), weights[1:].tolist()
