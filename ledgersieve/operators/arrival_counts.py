"""Point-in-time counts of each account's recent rows, as of each row's arrival.

Arrival order and event time are independent, so no single window gives this count, and a self-join
would be quadratic for high-volume accounts. Instead, each account's arrival sequence is recursively
bisected. Any two rows fall into opposite halves of exactly one span. Within a span, arrival order
no longer matters, and a running sum over event time counts the first-half rows for each second-half
row. An account with n rows costs O(n log n), and ``with_running_sums`` splits hot keys into slices.
"""

from pyspark.sql import DataFrame

from ledgersieve.functions.sql import extend, named, quoted
from ledgersieve.operators.skew import join_lookup_table, with_running_sums
from ledgersieve.sizing import stage_for_reuse
from ledgersieve.storage import materialize

# Sentinel level for the span with the history as its first half and the input rows as its second.
_BEFORE = -1


def count_arrived_since(
    rows: DataFrame, history: DataFrame, arrival_col: str, output_col: str
) -> DataFrame:
    """Return each row's ``arrival_col``, which must be unique, and its count as ``output_col``.

    Counts rows with the same ``account_id``, up to and including the current row, whose
    ``timestamp`` is at or after the current row's ``since``. A null on either side never matches.
    Rows in ``history`` all arrived before ``rows`` and do not need a ``since`` column.
    """
    arrival_key = quoted(arrival_col)
    numbered = materialize(
        with_running_sums(rows, ["account_id"], [arrival_col], place="1")
    )
    depth_expr = "IF(count(*) > 1, length(bin(count(*) - 1)), 0)"
    depths = numbered.groupBy("account_id").agg(*named(depth=depth_expr))
    levels = extend(
        join_lookup_table(numbered, depths, ["account_id"], [arrival_col]),
        level=f"explode(sequence({_BEFORE}, depth - 1))",
    )
    spans = extend(
        levels,
        span=f"IF(level = {_BEFORE}, 0, shiftright(place - 1, level + 1))",
        asks=f"level = {_BEFORE} OR shiftright(place - 1, level) % 2 = 1",
        itself=f"int(level = {_BEFORE} AND timestamp >= since)",
    )
    history_span = extend(history, level=str(_BEFORE), span="0L", asks="false")
    events = spans.unionByName(history_span, allowMissingColumns=True).select(
        *("account_id", "level", "span", "asks", "itself", arrival_key),
        *named(age="-unix_micros(IF(asks, since, timestamp))"),
    )
    running_counts = with_running_sums(
        stage_for_reuse(events.where("age IS NOT NULL OR asks")),
        ["account_id", "level", "span"],
        ["age", "asks", arrival_col],
        found="int(NOT asks)",
    )
    return (
        running_counts.where("asks")
        .groupBy(arrival_key)
        .agg(*named(**{output_col: "sum(found + nvl(itself, 0))"}))
    )
