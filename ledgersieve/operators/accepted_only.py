"""Daily limit validation in which only accepted transactions count toward the limit.

Until the limit is exceeded, an account's spend is a plain running sum, which covers most days.
After a day's first breach, whether a transaction is accepted depends on which earlier ones were,
which a window function cannot express. Only those rows are scanned sequentially, in Arrow batches.
Hot keys are split into slices and scanned in parallel, after a few short passes have computed each
slice's opening spend.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions import money
from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.operators.chain import HITS, RuleChain
from ledgersieve.operators.normalize import typed
from ledgersieve.operators.rules import DAILY_LIMIT
from ledgersieve.operators.skew import SLICE, HotKeySlices, join_null_safe
from ledgersieve.operators.totals import CONTRIBUTION, DAY, with_day, with_day_total
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER
from ledgersieve.sizing import materialize_small_table
from ledgersieve.storage import materialize

_KEYS = [DAY, "account_id"]

# The scan represents amounts in millionths, which must fit in 64-bit integers.
_MAX_LIMIT = 1e12


def validate_accepted_only(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Validate each row against ``spent_before``, the account's accepted spend so far that day.

    Rejected transactions do not count toward the limit, so a small amount can pass after a large
    one is rejected. Returns the ``order`` columns, ``spent_before``, the verdict columns and
    ``batch_status``, the status under the standard running total.
    """
    if (
        DAILY_LIMIT in policy.disabled_rules
        or not 0 <= policy.daily_limit_usd <= _MAX_LIMIT
    ):
        raise ValueError(
            f"the policy must enforce a daily limit from 0 to {_MAX_LIMIT:g}"
        )
    limit = int(Decimal(str(policy.daily_limit_usd)) * 1_000_000)
    sort_cols = [typed("timestamp"), *order]
    chain = RuleChain(policy, transactions)
    limit_bit = chain.bits[DAILY_LIMIT]

    capped_amount = f"least({CONTRIBUTION}, {literal(policy.daily_limit_usd + 1.0)})"
    units, millionths = money.parts(capped_amount).values()
    rows = extend(
        chain.judged(with_day(chain.screened()), CONTRIBUTION),
        __other_hits=f"{HITS} & {literal(~limit_bit)}",
        __asked=f"bigint({units}) * 1000000 + {millionths}",
    )
    counts_toward_limit = (
        f"{DAY} IS NOT NULL AND {chain.status('__other_hits')} != 'REJECTED'"
    )
    rows = extend(rows, __spend=f"IF({counts_toward_limit}, __asked, 0)")

    running_totals = with_day_total(
        rows, order, __wanted="CAST(__spend AS decimal(20, 0))"
    )
    keep_cols = [*order, "__other_hits", "__asked", "batch_status"]
    evaluated = materialize(
        extend(chain.judged(running_totals), batch_status=chain.status()).select(
            *_KEYS,
            sort_cols[0],
            *keep_cols,
            "__spend",
            *named(__before="__wanted - __spend"),
        )
    )
    no_prior_breach = f"__before <= {literal(limit)}"
    resolved = evaluated.where(no_prior_breach).select(
        *keep_cols, *named(__spent="bigint(__before)")
    )

    # The first row to breach the limit is rejected, so reuse it to seed the scan with prior spend.
    rows_to_scan = extend(
        evaluated.where(f"__before + __spend > {literal(limit)}"),
        __spend=f"IF({no_prior_breach}, bigint(__before), __spend)",
    )
    slices = HotKeySlices(rows_to_scan, _KEYS, sort_cols)
    if slices.any_hot:
        seeded = slices.carry_in(
            slices.assign(rows_to_scan),
            _compute_spend_per_slice(rows_to_scan, slices, limit),
        )
    else:
        seeded = extend(rows_to_scan, __opening="0L")
    scanned = _walk(seeded, slices, limit, keep=[*keep_cols, "__before"]).where(
        f"NOT {no_prior_breach}"
    )

    limit_hit = f"IF(__spent + __asked > {literal(limit)}, {literal(limit_bit)}, 0)"
    combined = resolved.union(scanned.select(*keep_cols, "__spent"))
    return extend(combined, **{HITS: f"__other_hits + {limit_hit}"}).select(
        *order, *named(spent_before="__spent / 1e6", **chain.verdict()), "batch_status"
    )


def _compute_spend_per_slice(
    rows: DataFrame, slices: HotKeySlices, limit: int
) -> DataFrame:
    """Return each hot-key slice's accepted spend as ``__opening``, to be summed into later slices.

    Each pass resolves the slices up to and including the first that breaches the limit. It then
    filters out later rows that exceed the remaining limit, which is nearly all of them.
    """
    sort_cols = slices.order
    hot_rows = slices.hot_rows(rows)
    pending = hot_rows.select(
        *_KEYS, *sort_cols, "__spend", *named(__home=SLICE, __settled="0L")
    )
    partial_sums = [
        materialize_small_table(
            extend(pending.select(*_KEYS, "__home").distinct(), __accepted="0L")
        )
    ]
    while True:
        pending = materialize(pending.where(f"__settled + __spend <= {literal(limit)}"))
        pass_slices = HotKeySlices(pending, _KEYS, sort_cols)
        sliced = pass_slices.assign(pending)
        requested_sum = named(__earlier="sum(CAST(__spend AS decimal(20, 0)))")
        seeded = extend(
            pass_slices.carry_in(
                sliced, sliced.groupBy(*_KEYS, SLICE).agg(*requested_sum)
            ),
            __opening="__settled + coalesce(__earlier, 0)",
        )
        is_opening_exact = f"__opening <= {literal(limit)}"
        accepted_sum = f"sum(IF(__spent + __spend <= {literal(limit)}, __spend, 0))"
        scanned = _walk(
            seeded.where(is_opening_exact), pass_slices, limit, keep=[*_KEYS, "__home"]
        )
        partial_sums.append(
            materialize_small_table(
                scanned.groupBy(*_KEYS, "__home").agg(*named(__accepted=accepted_sum))
            )
        )
        if not pass_slices.any_hot:
            break
        pass_totals = F.broadcast(
            partial_sums[-1].groupBy(*_KEYS).agg(*named(__gained="sum(__accepted)"))
        )
        remaining = join_null_safe(
            seeded.where(f"NOT {is_opening_exact}"), pass_totals, _KEYS, "inner"
        )
        pending = extend(remaining, __settled="__settled + __gained").select(
            *pending.columns
        )
    by_slice = reduce(DataFrame.union, partial_sums).groupBy(
        *_KEYS, *named(**{SLICE: "__home"})
    )
    return by_slice.agg(*named(__opening="sum(__accepted)"))


def _walk(
    rows: DataFrame, slices: HotKeySlices, limit: int, keep: Sequence[str]
) -> DataFrame:
    """Scan each slice in order, adding ``__spent``: ``__opening`` plus prior accepted spend."""

    def scan_batches(batches):
        import pyarrow as pa

        spent = 0
        for batch in batches:
            starts, amounts = (
                batch[name].to_numpy().tolist() for name in ("__start", "__spend")
            )
            spent_before = []
            for start, amount in zip(starts, amounts, strict=True):
                if start >= 0:
                    spent = start
                spent_before.append(spent)
                if spent + amount <= limit:
                    spent += amount
            yield batch.append_column("__spent", pa.array(spent_before, pa.int64()))

    is_first = f"row_number() {slices.so_far} = 1"
    marked = extend(rows, __start=f"IF({is_first}, bigint(coalesce(__opening, 0)), -1)")
    sorted_rows = marked.sortWithinPartitions(*slices.partition, *slices.order)
    projected = sorted_rows.select(*keep, "__start", "__spend")
    return projected.mapInArrow(
        scan_batches, extend(projected, __spent="bigint(NULL)").schema
    )
