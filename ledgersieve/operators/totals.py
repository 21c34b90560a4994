"""Transaction totals per account and UTC day, which are checked against the daily limit.

Every positive amount counts, regardless of type, currency or validation status, with no currency
conversion. Account IDs are compared as stored, and rows without one share a single total per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import clock, money
from ledgersieve.functions.sql import extend, named
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.skew import with_running_sums
from ledgersieve.schema import ARRIVAL_ORDER

DAY = "__day"
DAY_TOTAL = "__day_total"

CONTRIBUTION = money.contribution(typed("amount"))


def daily_running_total(
    transactions: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Add ``tx_date`` and ``daily_accumulated_usd``, the daily running total including the row.

    Rows are ordered by timestamp, then by ``order``. A row without a valid timestamp has no date:
    its total is its own contribution, and it is excluded from all other totals.
    """
    fields = ("account_id", "amount", "timestamp")
    totals_df = with_day_total(with_typed_values(transactions, fields), order)
    renamed_df = totals_df.withColumnsRenamed(
        {DAY: "tx_date", DAY_TOTAL: "daily_accumulated_usd"}
    )
    return renamed_df.drop(*map(typed, fields))


def with_day(df: DataFrame) -> DataFrame:
    """Add ``DAY`` to rows with typed values."""
    return extend(df, **{DAY: clock.utc_date(typed("timestamp"))})


def with_day_total(
    df: DataFrame,
    order: Sequence[str],
    within: Sequence[str] = (),
    /,
    **extra_exprs: str,
) -> DataFrame:
    """Add ``DAY`` and ``DAY_TOTAL`` in event-time order; ``within`` lists extra partition keys.

    Each keyword adds the running sum of another expression in the same pass.
    """
    return _with_running_total(
        _with_amount_parts(df), within, [typed("timestamp"), *order], **extra_exprs
    )


def with_arrival_total(
    df: DataFrame,
    order: Sequence[str],
    opening: DataFrame | None = None,
    busiest: int | None = None,
) -> DataFrame:
    """Add ``DAY`` and ``DAY_TOTAL`` in arrival order, as an online service would compute them.

    ``opening`` holds the totals of earlier batches, as returned by ``compute_account_day_totals``.
    ``busiest`` is the maximum row count per account and date (including null) in ``df``, if known.
    """
    amounts_df = _with_amount_parts(df)
    if opening is None:
        return _with_running_total(amounts_df, (), order, busiest)
    # Union the opening totals as rows that sort first to avoid a join on the skewed key.
    opening_exprs = {
        "__units": "total.units",
        "__millionths": "total.millionths",
        "__old": "true",
    }
    opening_rows = opening.select(
        "account_id", *named(**{DAY: "tx_date"}, **opening_exprs)
    )
    combined_df = amounts_df.unionByName(opening_rows, allowMissingColumns=True)
    return (
        _with_running_total(combined_df, (), order, busiest)
        .where("__old IS NULL")
        .drop("__old")
    )


def compute_account_day_totals(
    transactions: DataFrame, *, undated: bool = False
) -> DataFrame:
    """Compute ``n_tx``, ``total`` (money struct) and ``last_timestamp`` per account and date.

    With ``undated``, rows without a valid timestamp are included under a null ``tx_date``.
    """
    timestamp_col = typed("timestamp")
    return (
        with_typed_values(transactions, ("account_id", "amount", "timestamp"))
        .where("true" if undated else f"{timestamp_col} IS NOT NULL")
        .groupBy("account_id", *named(tx_date=clock.utc_date(timestamp_col)))
        .agg(
            *named(
                n_tx="count(*)",
                total=money.total(CONTRIBUTION),
                last_timestamp=f"max({timestamp_col})",
            )
        )
    )


def _with_amount_parts(df: DataFrame) -> DataFrame:
    # Keep an existing DAY column so that a second total reuses the first one's shuffle.
    dated_df = df if DAY in df.columns else with_day(df)
    units, millionths = money.parts(CONTRIBUTION).values()
    return extend(dated_df, __units=units, __millionths=millionths)


def _with_running_total(
    amounts_df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    busiest: int | None = None,
    /,
    **extra_exprs: str,
) -> DataFrame:
    amount_parts = {"__day_units": "__units", "__day_millionths": "__millionths"}
    sums_df = with_running_sums(
        amounts_df,
        [*within, DAY, "account_id"],
        order,
        busiest,
        **amount_parts,
        **extra_exprs,
    )
    row_amount = money.parts_to_double("__units", "__millionths")
    running_total = money.parts_to_double("__day_units", "__day_millionths")
    totals_df = extend(
        sums_df, **{DAY_TOTAL: f"IF({DAY} IS NULL, {row_amount}, {running_total})"}
    )
    return totals_df.drop("__units", "__millionths", "__day_units", "__day_millionths")
