"""Amount distribution statistics: percentiles, outliers, histograms and box plots.

All functions use every finite amount, including zeros and negatives, without currency conversion.
The ``estimate_`` variants save one pass over the data in exchange for a bounded rank error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import money
from ledgersieve.functions.sql import array_of, extend, literal, named
from ledgersieve.operators.order_statistics import (
    compute_exact_percentiles,
    with_group_stats,
)
from ledgersieve.sizing import group_for_partial_sketches

# A KLL sketch of this size has a rank error below 0.02% at 99% confidence, and practically never
# exceeds the documented 0.1% bound.
_SKETCH_SIZE = 16_384

_FENCES = {
    "lower_fence": "round(q1 - 1.5D * (q3 - q1), 6)",
    "upper_fence": "round(q3 + 1.5D * (q3 - q1), 6)",
}
_IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"
_BOX_PLOT_COLUMNS = ("transaction_type", "n", "q1", "median", "q3")


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Return one row with the count, mean, exact p50, p90 and p99, and maximum of the amounts."""
    amounts = _select_finite_amounts(transactions)
    mean = amounts.selectExpr(
        f"try_divide({money.exact_sum('value')}, count(*))"
    ).scalar()
    percentiles = compute_exact_percentiles(
        amounts, [], p50=50, p90=90, p99=99, max_amount=100
    )
    return percentiles.select(
        "n", mean.alias("mean_amount"), "p50", "p90", "p99", "max_amount"
    )


def estimate_amount_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return one row per percentile. Each ``estimate`` is an observed amount near that rank."""
    estimates = _estimate_group_percentiles(
        _select_finite_amounts(transactions), percentiles
    )
    stack_args = ", ".join(
        f"{pct:d}, n, found[{i}]" for i, pct in enumerate(percentiles)
    )
    return estimates.selectExpr(
        f"stack({len(percentiles)}, {stack_args}) AS (pct, n, estimate)"
    )


def amount_outliers(transactions: DataFrame) -> DataFrame:
    """Return one row with the quartiles, 1.5 * IQR fences, and outlier count and percentage."""
    amounts = _select_finite_amounts(transactions)
    stats = (
        extend(compute_exact_percentiles(amounts, [], q1=25, q3=75), **_FENCES)
        .drop("n")
        .first()
    )
    constants = {
        name: f"double({literal(value)})" for name, value in stats.asDict().items()
    }
    outlier_count = f"count_if({_IS_OUTLIER})"
    counts = extend(amounts, **constants).agg(
        *named(
            outliers=outlier_count,
            outlier_pct=f"try_divide(100 * {outlier_count}, count(*))",
        )
    )
    return counts.select(*named(**constants), "outliers", "outlier_pct")


def compute_amount_histogram(transactions: DataFrame, bins: int = 60) -> DataFrame:
    """Count amounts in equal-width bins from the minimum to the maximum, including empty bins."""
    amounts = _select_finite_amounts(transactions)
    low, high = amounts.selectExpr("min(value)", "max(value)").first()
    all_bins = transactions.sparkSession.range(1, 1 if low is None else bins + 1, 1, 1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    low_sql, high_sql = literal(low), literal(high)
    # Halve the bounds so that the range cannot overflow, even for the largest doubles.
    half_range = literal(high / 2 - low / 2)
    position = f"try_divide(value / 2 - {low_sql} / 2, {half_range})"
    binned = amounts.select(
        *named(bin=f"least(floor({position} * {bins:d}) + 1, {bins:d})", n="1L")
    )
    counts = (
        binned.union(all_bins.selectExpr("id", "0L"))
        .groupBy("bin")
        .agg(*named(n="sum(n)"))
    )

    def build_edge_expr(index: str) -> str:
        return f"2 * ({low_sql} / 2 + {index} * ({half_range} / {bins:d}))"

    upper_edge = f"IF(bin = {bins:d}, {high_sql}, {build_edge_expr('bin')})"
    return counts.select(
        *named(
            bin="int(bin)",
            lower_edge=build_edge_expr("(bin - 1)"),
            upper_edge=upper_edge,
        ),
        "n",
    )


def compute_box_stats_by_type(transactions: DataFrame) -> DataFrame:
    """Compute exact quartiles, box plot whiskers and outlier counts per transaction type."""
    amounts = _select_amounts_by_type(transactions)
    quartiles = compute_exact_percentiles(
        amounts, ["transaction_type"], q1=25, median=50, q3=75
    )
    return _aggregate_outlier_stats(
        amounts,
        quartiles,
        whisker_lo="least(min(IF(value >= lower_fence, value, NULL)), min(q1))",
        whisker_hi="greatest(max(IF(value <= upper_fence, value, NULL)), max(q3))",
    )


def estimate_box_stats_by_type(transactions: DataFrame) -> DataFrame:
    """Estimate quartiles per transaction type, with an exact outlier count for their fences."""
    amounts = _select_amounts_by_type(transactions)
    sketches = _estimate_group_percentiles(amounts, [25, 50, 75], "transaction_type")
    quartiles = extend(
        sketches, q1="found[0]", median="found[1]", q3="found[2]"
    ).select(*_BOX_PLOT_COLUMNS)
    return _aggregate_outlier_stats(amounts, quartiles)


def _aggregate_outlier_stats(
    amounts: DataFrame, quartiles: DataFrame, **whiskers: str
) -> DataFrame:
    key, *stat_cols = _BOX_PLOT_COLUMNS
    with_fences = with_group_stats(amounts, extend(quartiles, **_FENCES), [key])
    return with_fences.groupBy(key).agg(
        *named(**{name: f"max({name})" for name in stat_cols}),
        *named(**whiskers, outliers=f"sum(IF({_IS_OUTLIER}, weight, 0))"),
    )


def _select_finite_amounts(transactions: DataFrame, *keys: str) -> DataFrame:
    finite_rows = transactions.where(
        "amount > double('-inf') AND amount < double('inf')"
    )
    return finite_rows.selectExpr(*keys, "amount AS value")


def _select_amounts_by_type(transactions: DataFrame) -> DataFrame:
    return _select_finite_amounts(
        transactions.where("transaction_type IS NOT NULL"), "transaction_type"
    )


def _estimate_group_percentiles(
    amounts: DataFrame, percentiles: Sequence[int], *keys: str
) -> DataFrame:
    """Return each group's row count ``n`` and array of approximate percentiles ``found``."""
    partial_sketches = group_for_partial_sketches(amounts, *keys).agg(
        *named(n="count(*)", sketch=f"kll_sketch_agg_double(value, {_SKETCH_SIZE})")
    )
    merged = partial_sketches.groupBy(*keys).agg(
        *named(
            n="coalesce(sum(n), 0)",
            sketch=f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})",
        )
    )
    quantiles = f"kll_sketch_get_quantile_double(sketch, {array_of(p / 100 for p in percentiles)})"
    return extend(merged, found=f"IF(n > 0, {quantiles}, NULL)")
