"""Daily limit validation on amounts converted to USD, compared with the unconverted result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import money
from ledgersieve.functions.parsing import stripped
from ledgersieve.functions.sql import extend, named
from ledgersieve.operators.chain import RuleChain
from ledgersieve.operators.normalize import typed
from ledgersieve.operators.skew import join_lookup_table
from ledgersieve.operators.totals import DAY, DAY_TOTAL, with_day, with_day_total
from ledgersieve.operators.validation import build_results
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER

_AMOUNT = typed("amount")


def validate_with_currency_conversion(
    transactions: DataFrame,
    exchange_rates: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Validate the daily limit against ``amount_usd``. Other rules use the original amounts.

    ``usd_per_unit`` is the currency's latest valid rate as of the transaction date. If there is
    none, it is null and the unconverted amount is used. ``batch_status`` is the status without
    conversion, and ``changed`` flags rows where the two statuses differ.
    """
    chain = RuleChain(policy, transactions)
    rows = extend(with_day(chain.screened()), __code=f"upper({typed('currency')})")
    rows = join_lookup_table(
        rows, _get_effective_rates(rows, exchange_rates), ["__code", DAY], order, "left"
    )
    rows = extend(rows, __rate="IF(__code = 'USD', 1D, __rate)")
    rows = extend(rows, __usd=money.converted(_AMOUNT, "coalesce(__rate, 1D)"))

    units, millionths = money.parts(money.contribution("__usd")).values()
    rows = with_day_total(rows, order, __usd_units=units, __usd_millionths=millionths)
    running_total = money.parts_to_double("__usd_units", "__usd_millionths")
    day_total = f"IF({DAY} IS NULL, {money.contribution('__usd')}, {running_total})"
    evaluated = chain.judged(
        extend(chain.judged(rows), __unconverted=chain.status()), day_total
    )
    extra_cols = {
        "usd_per_unit": "__rate",
        "amount_usd": "__usd",
        "daily_accumulated_usd": DAY_TOTAL,
        "batch_status": "__unconverted",
        "changed": f"__unconverted != {chain.status()}",
    }
    return build_results(chain, evaluated, extra_cols, reasons=False)


def _get_effective_rates(rows: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Return the forward-filled ``__rate`` for each currency and date in ``rows`` that has one."""
    quotes = (
        exchange_rates.where("usd_per_unit > 0 AND usd_per_unit < double('inf')")
        .groupBy(*named(__code=f"upper({stripped('currency')})", **{DAY: "rate_date"}))
        .agg(*named(__quote="max_by(usd_per_unit, rate_id)"))
    )
    lookup_keys = extend(rows.select("__code", DAY).distinct(), __quote="double(NULL)")
    latest_quote = f"last(__quote, true) OVER (PARTITION BY __code ORDER BY {DAY})"
    return (
        extend(
            quotes.union(lookup_keys).dropna(subset=["__code", DAY]),
            __rate=latest_quote,
        )
        .where("__quote IS NULL AND __rate IS NOT NULL")
        .drop("__quote")
    )
