"""Running sums and joins that stay parallel under key skew.

A window sends all rows of a key to one task, and adaptive query execution cannot split it. This
module detects hot keys by sampling and range-partitions each into consecutive *slices* of bounded
size; other keys are not split. Sampling only determines the slice boundaries, so results are exact
for any sample. Without hot keys, the plan is a regular window or join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.clock import ISO_PATTERN
from ledgersieve.functions.sql import extend, is_in, named, quoted
from ledgersieve.sizing import (
    try_broadcast,
    get_largest_input_rows,
    is_small,
    materialize_small_table,
    stage_for_reuse,
    slice_rows,
)

# Slice ID column: 0 for unsplit keys; positive and increasing in sort order within a hot key.
SLICE = "__slice"

# Beyond this many slices, slice size grows with the table to bound the sample and all broadcasts.
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 32

_LOSSLESS_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": ISO_PATTERN}


class HotKeySlices:
    """Slice boundaries for the hot keys of ``df``, grouped by ``keys`` and sorted by ``order``.

    Finding the boundaries takes extra passes over those columns of a large ``df``, so pass a table
    or a cheap projection of one. Rows that tie on ``order`` stay in the same slice. If the row
    count of the ``largest`` group is known and fits in one slice, ``df`` is not read at all.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        largest: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        # Groups are identified by key hash. A collision only splits a group unnecessarily.
        self._group = f"xxhash64({_column_list_sql(keys)})" if keys else "0L"
        self._place = f"struct({self._group} AS __group, {_column_list_sql(order)})"
        self._is_hot = "false"
        self._cuts: Column | None = None
        self._cut_count = 0
        fits_one_slice = (
            is_small(df) if largest is None else largest <= slice_rows(df.sparkSession)
        )
        if not fits_one_slice:
            self._find_cuts(df)

    @property
    def any_hot(self) -> bool:
        return self._cut_count > 0

    @property
    def partition(self) -> list[str]:
        """The columns to partition by after ``assign``."""
        return [*self.keys, SLICE] if self.any_hot else self.keys

    @property
    def so_far(self) -> str:
        """The SQL window from the start of the slice through the current row."""
        return _window_sql(self.partition, self.order, "CURRENT ROW")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID."""
        if not self.any_hot:
            return extend(df, **{SLICE: "0"})
        # Precompute the sort key, since the binary search reads it at every step.
        keyed_df = extend(df, __place=f"IF({self._is_hot}, {self._place}, NULL)")
        sort_key = F.col("__place")
        slice_id = F.when(sort_key.isNull(), 0).otherwise(
            self._slice_after(lambda boundary: boundary < sort_key)
        )
        return keyed_df.withColumn(SLICE, slice_id).drop("__place")

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of hot keys, with their slice IDs."""
        return self.assign(df.where(self._is_hot))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of a table with the same key columns to every slice of its key."""
        key_hash = F.expr(self._group)
        first_slice = self._slice_after(lambda boundary: boundary["__group"] < key_hash)
        last_slice = self._slice_after(lambda boundary: boundary["__group"] <= key_hash)
        slice_ids = F.when(
            F.expr(self._is_hot), F.sequence(first_slice, last_slice)
        ).otherwise(F.lit([0]))
        return lookup_df.withColumn(SLICE, F.explode(slice_ids))

    def carry_in(self, df: DataFrame, slice_sums: DataFrame) -> DataFrame:
        """Join each sliced row to the sums of its key's preceding slices, or null if it has none.

        ``slice_sums`` has the keys, the slice ID and one column per sum, for hot keys only.
        It therefore has at most two rows per boundary, which makes it safe to broadcast.
        """
        join_keys = [*self.keys, SLICE]
        preceding_window = _window_sql(self.keys, [SLICE], "1 PRECEDING")
        sum_cols = [column for column in slice_sums.columns if column not in join_keys]
        offsets_df = extend(
            slice_sums, **{name: f"sum({name}) {preceding_window}" for name in sum_cols}
        )
        return join_null_safe(
            df, F.broadcast(materialize_small_table(offsets_df)), join_keys, "left"
        )

    def _find_cuts(self, df: DataFrame) -> None:
        slice_size = max(
            slice_rows(df.sparkSession), get_largest_input_rows(df) // _MAX_SLICES
        )
        stride = min(_SAMPLES_PER_SLICE, slice_size)
        sample_df = df.sample(stride / slice_size, seed=0).select(
            *named(cut=self._place)
        )
        ranked_df = extend(
            sample_df, n="row_number() OVER (PARTITION BY cut.__group ORDER BY cut)"
        )
        boundaries_df = ranked_df.where(f"n % {stride} = 0").agg(
            *named(cuts="collect_list(cut)")
        )
        # Embed the boundaries as literals so that every pass and task retry uses the same ones.
        boundaries_json, key_hashes = boundaries_df.select(
            F.to_json("cuts", _LOSSLESS_JSON_OPTIONS), "cuts.__group"
        ).first()
        if key_hashes:
            boundaries = F.from_json(
                F.lit(boundaries_json),
                boundaries_df.schema["cuts"].dataType,
                _LOSSLESS_JSON_OPTIONS,
            )
            self._cuts, self._cut_count = F.sort_array(boundaries), len(key_hashes)
            self._is_hot = is_in(self._group, sorted(set(key_hashes)))

    def _slice_after(self, precedes: Callable[[Column], Column]) -> Column:
        """Return 1 plus the number of boundaries that precede the row, using binary search."""

        def advance(slice_id: Column, step: Column) -> Column:
            is_past_boundary = precedes(F.get(self._cuts, slice_id + step - 2))
            return F.when(is_past_boundary, slice_id + step).otherwise(slice_id)

        steps = [1 << power for power in reversed(range(self._cut_count.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(1), advance)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    largest: int | None = None,
    /,
    **exprs: str,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each keyword expression.

    Null keys form groups like any other. ``order`` must be unique within a group, and the
    expressions must not be null. The rows are shuffled once, with or without hot keys. See
    ``HotKeySlices`` for ``largest``.
    """
    slices = HotKeySlices(df, keys, order, largest)
    window_sums = {name: f"sum({expr}) {slices.so_far}" for name, expr in exprs.items()}
    if not slices.any_hot:
        return extend(df, **window_sums)

    offset_cols = {name: f"__carried_{i}" for i, name in enumerate(exprs)}
    slice_sums = (
        slices.hot_rows(df)
        .groupBy(*slices.partition)
        .agg(
            *named(
                **{offset_cols[name]: f"sum({expr})" for name, expr in exprs.items()}
            )
        )
    )
    running_sums = {
        name: f"{sql} + coalesce({offset_cols[name]}, 0)"
        for name, sql in window_sums.items()
    }
    with_offsets_df = slices.carry_in(slices.assign(df), slice_sums)
    return extend(with_offsets_df, **running_sums).drop(SLICE, *offset_cols.values())


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, range-partitioning hot keys by ``order``.

    Null keys match each other. ``how`` is ``inner`` or ``left``.
    """
    slices = HotKeySlices(df, keys, order)
    if slices.any_hot:
        # Equal keys only produce the same hash if their data types match.
        column_types = dict(df.dtypes)
        lookup_df = extend(
            lookup_df,
            **{key: f"CAST({quoted(key)} AS {column_types[key]})" for key in keys},
        )
        df = slices.assign(df)
        lookup_df = slices.replicate(lookup_df)
    return join_null_safe(df, lookup_df, slices.partition, how).drop(SLICE)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a computed lookup table, by broadcast if it is small enough, else ``skew_join``."""
    lookup_df = stage_for_reuse(lookup_df)
    broadcast_df = try_broadcast(lookup_df)
    if broadcast_df is None:
        return skew_join(df, lookup_df, keys, order, how)
    return join_null_safe(df, broadcast_df, keys, how)


def filter_by_matching_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join existing rows to the incoming keys, broadcast if possible to avoid a shuffle."""
    incoming_keys = incoming_df.select(*keys).distinct()
    broadcast_keys = try_broadcast(incoming_keys)
    return join_null_safe(
        existing_df,
        incoming_keys if broadcast_keys is None else broadcast_keys,
        keys,
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_aliases = {key: f"__right_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def _window_sql(keys: Sequence[str], order: Sequence[str], frame_end: str) -> str:
    partition = f"PARTITION BY {_column_list_sql(keys)} " if keys else ""
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER ({partition}ORDER BY {_column_list_sql(order)} {frame})"


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
