"""Shared classifier training utilities: bounded stratified sampling and the Adam optimizer."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, max_rows: int, key: Column, stratum: Column
) -> DataFrame:
    """Sample up to ``max_rows`` rows, round-robin across strata so rare strata are represented.

    Rows are selected and deduplicated by the hash of ``key``, so the sample is independent of row
    order and partitioning. Each stratum is downsampled before sorting.
    """
    hashed_df = df.withColumns(
        {"__stratum": stratum, "__draw": F.pmod(F.xxhash64(key), _HASH_RANGE)}
    )
    strata = (
        hashed_df.groupBy("__stratum")
        .agg(F.count_distinct("__draw"))
        .limit(max_rows + 1)
        .collect()
    )
    if len(strata) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every class")
    if not strata:
        return df.limit(0)
    quota = 2 * max_rows // len(strata) + 32
    hash_thresholds = F.map_from_arrays(
        F.lit([name for name, _ in strata]),
        F.array(
            *(
                F.lit(_HASH_RANGE * min(quota, count) // count).cast("long")
                for _, count in strata
            )
        ),
    )
    stratum_rank = F.row_number().over(
        Window.partitionBy("__stratum").orderBy("__draw")
    )
    sampled_df = hashed_df.where(F.col("__draw") < hash_thresholds[F.col("__stratum")])
    ranked_df = sampled_df.dropDuplicates(["__stratum", "__draw"]).withColumn(
        "__turn", stratum_rank
    )
    return (
        ranked_df.orderBy("__turn", "__stratum")
        .limit(max_rows)
        .drop("__stratum", "__draw", "__turn")
    )


def minimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Minimize a loss with Adam, updating ``weights`` in place.

    The learning rate decays linearly toward zero over the second half of training.
    """
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, num_steps + 1):
        bias_correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        step_size = (
            rate * bias_correction * min(1.0, 2 * (num_steps + 1 - step) / num_steps)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
