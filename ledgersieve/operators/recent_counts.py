"""Rolling row counts per account over a trailing time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from ledgersieve.functions.clock import duration_micros
from ledgersieve.functions.sql import extend, literal, quoted
from ledgersieve.operators.skew import with_running_sums


def with_recent_count(
    df: DataFrame,
    output_col: str,
    lookback: timedelta,
    order_by: Sequence[str],
    *,
    same_instant: bool,
) -> DataFrame:
    """Add a rolling count of the account's earlier rows within ``lookback`` (inclusive).

    With ``same_instant``, the current row and others with the same timestamp also count. The count
    is null if ``account_id`` or ``timestamp`` is null. ``order_by`` must uniquely identify a row.

    A sliding window would take quadratic time in a single task for a high-volume account. Instead,
    each row emits a +1 event on entering the window and a -1 event on leaving it. The count is the
    running sum of those events, which takes linear time and can be split across tasks.
    """
    has_keys = "account_id IS NOT NULL AND timestamp IS NOT NULL"
    event_micros = "unix_micros(timestamp)"
    # For equal timestamps, phase -1 events sort before the input rows (phase 0) and phase 1 after.
    start_event = f"struct({event_micros}, {-1 if same_instant else 1}, 1)"
    end_event = f"struct({event_micros} + {literal(duration_micros(lookback))}, 1, -1)"
    events = df.where(has_keys).selectExpr(
        "account_id",
        *map(quoted, order_by),
        f"inline(array({start_event}, {end_event})) AS (__at, __phase, __step)",
    )
    input_rows = extend(df, __at=event_micros, __phase="0", __step="0")
    timeline = input_rows.unionByName(events, allowMissingColumns=True)
    running_counts = with_running_sums(
        timeline, ["account_id"], ["__at", "__phase", *order_by], __count="__step"
    )
    result = extend(
        running_counts.where("__phase = 0"),
        **{output_col: f"IF({has_keys}, __count, NULL)"},
    )
    return result.drop("__at", "__phase", "__step", "__count")
