"""Exact order statistics per group, without a global sort or loading a group into memory.

The first pass builds a fine-grained histogram, which Spark partially aggregates before the shuffle.
The histogram locates the few buckets containing the target ranks; the second pass sorts only those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions.sql import extend, named, quoted
from ledgersieve.operators.skew import join_null_safe, with_running_sums, skew_join
from ledgersieve.sizing import try_broadcast, stage_for_reuse
from ledgersieve.storage import materialize

# Monotonic log-scale bucketing with a relative width of 0.8%. All doubles fit in 182,000 buckets.
_BUCKET = "floor(signum(value) * least(log1p(abs(value)), 710) * 128)"


def get_values_at_ranks(
    values: DataFrame, keys: Sequence[str], /, **ranks: str
) -> DataFrame:
    """Return each group's count ``n`` and its value at each rank, given non-null doubles in ``value``.

    Each keyword argument is a SQL expression in ``n`` giving an ascending rank from 0 to ``n - 1``.
    It produces a column of that name and ``<name>_through``, the count of values at or below it.
    With no keys, the result always has one row, with ``n`` equal to 0 for empty input.
    """
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    bucket_keys = [*keys, "bucket"]
    bucketed = values.select(*keys, "value", *named(bucket=_BUCKET))
    histogram = extend(
        bucketed.groupBy(*bucket_keys).agg(*named(size="count(*)")),
        n=f"sum(size) OVER ({partition_clause})",
        below=f"sum(size) OVER ({partition_clause} ORDER BY bucket) - size",
    )
    contains_rank = " OR ".join(
        f"({rank}) BETWEEN below AND below + size - 1" for rank in ranks.values()
    )
    candidates = (
        with_group_stats(bucketed, histogram.where(contains_rank), bucket_keys)
        .groupBy(*bucket_keys, "value")
        .agg(*named(n="max(n)", below="max(below)", weight="sum(weight)"))
    )
    cumulative_counts = with_running_sums(
        stage_for_reuse(candidates), bucket_keys, ["value"], through="weight"
    )
    agg_exprs = {"n": "coalesce(max(n), 0)"}
    for name, rank in ranks.items():
        reaches_rank = f"below + through > ({rank})"
        agg_exprs[name] = f"min(IF({reaches_rank}, value, NULL))"
        agg_exprs[f"{name}_through"] = f"min(IF({reaches_rank}, below + through, NULL))"
    return cumulative_counts.groupBy(*keys).agg(*named(**agg_exprs))


def compute_exact_percentiles(
    values: DataFrame, keys: Sequence[str], /, **percentiles: int
) -> DataFrame:
    """Compute each group's count ``n`` and exact percentiles using linear interpolation."""
    ranks, interpolated = {}, {}
    for name, percentile in percentiles.items():
        scaled_rank = f"({percentile:d} * (n - 1))"
        low, high = f"{name}_low", f"{name}_high"
        ranks[low] = f"{scaled_rank} DIV 100"
        ranks[high] = f"({scaled_rank} + 99) DIV 100"
        interpolated[name] = f"{low} + ({high} - {low}) * ({scaled_rank} % 100 / 100)"
    return get_values_at_ranks(values, keys, **ranks).select(
        *keys, "n", *named(**interpolated)
    )


def with_group_stats(
    values: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each ``value`` to its ``group_stats`` row. Each output row represents ``weight`` values.

    If there are too many groups to broadcast, pre-aggregate duplicate values and split hot keys
    with a skew join.
    """
    broadcast_stats = try_broadcast(group_stats)
    if broadcast_stats is not None:
        return join_null_safe(
            extend(values, weight="1L"), broadcast_stats, keys, "inner"
        )
    value_counts = materialize(
        values.groupBy(*keys, "value").agg(*named(weight="count(*)"))
    )
    return skew_join(value_counts, materialize(group_stats), keys, ["value"])
