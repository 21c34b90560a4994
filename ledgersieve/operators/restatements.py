"""Restatements caused by later deliveries: each row's initial and final total and status.

A row's initial total covers the earlier rows of its account-day that had been delivered by its own
``load_date``. Re-evaluating the history for every delivery would multiply the row count by the
number of deliveries. Instead, the delivery's day offset is decomposed into radix digits. Two
deliveries are ordered by their most significant differing digit, so one running sum per digit
value and position covers every row without replicating any.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import money
from ledgersieve.functions.sql import extend, named
from ledgersieve.operators.chain import RuleChain
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.skew import join_lookup_table, with_running_sums
from ledgersieve.operators.totals import CONTRIBUTION, DAY, with_day
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER
from ledgersieve.storage import materialize

# Two digits cover 64 days of deliveries, and four cover eleven years.
_BASE = 8

_ACCOUNT_DAY_KEYS = [DAY, "account_id"]


def find_restatements(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the rows whose daily total was changed by a later delivery.

    Each row has its ``first_status``, as of its ``load_date``, and its ``final_status``. Only
    account-days that span multiple deliveries are evaluated.
    """
    chain = RuleChain(policy, transactions)
    df = with_day(chain.screened())
    account_days = df.where(f"{DAY} IS NOT NULL").groupBy(*_ACCOUNT_DAY_KEYS)
    multi_delivery_days = account_days.agg(
        *named(several="min(load_date) < max(load_date)")
    ).where("several")
    df = join_lookup_table(
        df, multi_delivery_days.drop("several"), _ACCOUNT_DAY_KEYS, order
    )
    df = _split_totals_by_delivery(materialize(df), [typed("timestamp"), *order])
    for status_col, millionths in (
        ("first_status", "__seen"),
        ("final_status", "__seen + __unseen"),
    ):
        evaluated_df = chain.judged(df, f"({millionths}) / 1e6")
        df = extend(evaluated_df, **{status_col: chain.status()})
    return df.where("__unseen > 0 AND __seen < double('inf')").select(
        *order,
        "account_id",
        "load_date",
        *named(tx_date=DAY),
        "first_status",
        "final_status",
    )


def count_restatements_by_delivery(
    transactions: DataFrame, restatements: DataFrame
) -> DataFrame:
    """Count rows, late-arriving rows, and revised totals and statuses for each delivery."""
    dated_df = with_day(with_typed_values(transactions, ["timestamp"]))
    delivered_df = dated_df.select(
        "load_date", *named(late=f"({DAY} < load_date) IS TRUE")
    )
    revised_df = restatements.select(
        "load_date", *named(overturned="first_status != final_status")
    )
    metrics = named(
        n="count(late)",
        late_rows="count_if(late)",
        totals_revised="count(overturned)",
        statuses_revised="count_if(overturned)",
    )
    combined_df = delivered_df.unionByName(revised_df, allowMissingColumns=True)
    return combined_df.groupBy("load_date").agg(*metrics)


def _split_totals_by_delivery(df: DataFrame, event_order: Sequence[str]) -> DataFrame:
    """Split each running total into ``__seen`` (as of the row's delivery) and ``__unseen`` (later).

    Both store millionths as doubles, which is exact for totals up to nine billion.
    """
    min_day, max_day = df.selectExpr(
        "min(unix_date(load_date))", "max(unix_date(load_date))"
    ).first()
    day_offset = f"(unix_date(load_date) - {min_day or 0:d})"
    place_values = [1]
    while place_values[0] * _BASE <= (max_day or 0) - (min_day or 0):
        place_values.insert(0, place_values[0] * _BASE)

    units, millionths = money.parts(CONTRIBUTION).values()
    df = extend(df, __own=f"{units} * 1e6 + {millionths}", __seen="0D", __unseen="0D")
    keys = _ACCOUNT_DAY_KEYS
    for place_value in place_values:
        df = extend(df, __digit=f"{day_offset} DIV {place_value} % {_BASE}")
        digit_exprs = {
            f"__sum_{d}": f"IF(__digit = {d}, __own, 0)" for d in range(_BASE)
        }
        seen_operator = "<=" if place_value == 1 else "<"
        df = extend(
            with_running_sums(df, keys, event_order, **digit_exprs),
            __seen=f"__seen + {_conditional_sum_sql(seen_operator)}",
            __unseen=f"__unseen + {_conditional_sum_sql('>')}",
            __leading_digits=f"{day_offset} DIV {place_value}",
        ).drop(*digit_exprs)
        keys = [*_ACCOUNT_DAY_KEYS, "__leading_digits"]
    return df


def _conditional_sum_sql(comparison: str) -> str:
    return " + ".join(
        f"IF({d} {comparison} __digit, __sum_{d}, 0)" for d in range(_BASE)
    )
