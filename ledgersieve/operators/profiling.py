"""Transaction profiling: dataset size, data quality, volume over time and account statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions import clock, money
from ledgersieve.functions.ratios import percent_half_even
from ledgersieve.functions.sql import array_of, extend, literal, named, quoted
from ledgersieve.schema import FIELDS
from ledgersieve.sizing import group_for_partial_sketches

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# HyperLogLog (HLL) sketches use 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14

_TX_DATE = clock.utc_date("timestamp")

# Types that convert losslessly to bigint, so they can share a column with bigint values.
_INTEGER_CONVERTERS = {"timestamp": "unix_micros", "boolean": "bigint"}


def dataset_overview(transactions: DataFrame) -> DataFrame:
    """Return one row with the row count, timestamp range and exact distinct account count."""
    return transactions.agg(
        *named(
            n_rows="count(*)",
            min_ts="min(timestamp)",
            max_ts="max(timestamp)",
            n_accounts="count(DISTINCT account_id)",
        )
    )


def profile_columns(
    transactions: DataFrame, columns: Sequence[str] = FIELDS, *, exact: bool = True
) -> DataFrame:
    """Return each column's type, null count and distinct non-null count, treating NaN as null.

    Exact counts shuffle every distinct value. Estimates (``exact=False``) shuffle only sketches.
    """
    dtypes = dict(transactions.dtypes)
    value_exprs, stack_rows = {}, []
    for i, column in enumerate(columns):
        alias, quoted_name = f"value_{i}", quoted(column)
        # Adding 0 normalizes -0.0 to 0.0 so they count as one distinct value.
        value_exprs[alias] = (
            f"nanvl({quoted_name}, NULL) + 0"
            if dtypes[column] in ("float", "double")
            else quoted_name
        )
        stack_rows.append(
            f"{literal(column)}, {literal(dtypes[column])}, n - filled_{i}, distinct_{i}"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, dtype, n_null, n_distinct)"
    values = transactions.select(*named(**value_exprs))
    counts = _compute_exact_counts(values) if exact else _estimate_counts(values)
    per_column = counts.selectExpr("n", stack_expr)
    pct_cols = named(null_pct=percent_half_even("n_null", "n", 2))
    return per_column.select("column_name", "dtype", "n_null", *pct_cols, "n_distinct")


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Count transactions per UTC hour of day, omitting hours with no transactions."""
    return (
        transactions.where("timestamp IS NOT NULL")
        .groupBy(*named(hour_utc=clock.utc_hour("timestamp")))
        .agg(*named(n="count(*)"))
        .orderBy("hour_utc")
    )


def weekday_volume(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, distinct date count and daily average for Monday to Sunday.

    Weekdays rarely occur equally often in a dataset, so only the averages are comparable.
    """
    per_date = transactions.groupBy(*named(tx_date=_TX_DATE)).agg(*named(n="count(*)"))
    stack_args = ", ".join(
        f"'{name}', coalesce(sum(IF(weekday(tx_date) = {i}, n, 0)), 0), "
        f"count_if(weekday(tx_date) = {i})"
        for i, name in enumerate(WEEKDAYS)
    )
    per_weekday = per_date.selectExpr(
        f"stack({len(WEEKDAYS)}, {stack_args}) AS (weekday, total, occurrences)"
    )
    return extend(per_weekday, avg_per_occurrence="try_divide(total, occurrences)")


def account_risk_profile(results: DataFrame) -> DataFrame:
    """Aggregate volume, amounts, rejections, reviews, fraud labels and age per account.

    ``n_tx`` counts only rows with a transaction ID, so ``rejection_rate`` can exceed 1.
    """
    amount = money.finite_or_null("amount")
    agg_exprs = named(
        n_tx="count(transaction_id)",
        total=money.total(amount),
        amounts=f"count({amount})",
        rejected="count_if(validation_status = 'REJECTED')",
        in_review="count_if(validation_status = 'REVIEW')",
        flagged="count_if(is_flagged)",
        account_age="max(account_age_days)",
    )
    account_stats = (
        results.where("account_id IS NOT NULL").groupBy("account_id").agg(*agg_exprs)
    )
    total = money.value("total")
    return account_stats.select(
        "account_id",
        "n_tx",
        *named(
            total_amount=f"coalesce({total}, 0)",
            avg_amount=f"try_divide({total}, amounts)",
        ),
        "rejected",
        "in_review",
        "flagged",
        "account_age",
        *named(rejection_rate="try_divide(rejected, n_tx)"),
    )


def top_risky_accounts(profiles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top profiles by rejection rate, then total amount, with their rank in ``place``."""
    order_by = [
        F.desc_nulls_last("rejection_rate"),
        F.desc("total_amount"),
        F.asc("account_id"),
    ]
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return profiles.orderBy(*order_by).limit(top_n).select(rank, "*")


def estimate_active_accounts(results: DataFrame) -> DataFrame:
    """Estimate daily active accounts and rolling 7-day active and rejected accounts per UTC date.

    HLL sketches are built once per day; each 7-day estimate is the union of the daily sketches.
    """
    rejected_account = "IF(validation_status = 'REJECTED', account_id, NULL)"
    daily_sketches = (
        results.where("timestamp IS NOT NULL")
        .groupBy(*named(day=_TX_DATE))
        .agg(
            *named(
                n="count(*)",
                active=_sketch_agg_sql("account_id"),
                rejected=_sketch_agg_sql(rejected_account),
            )
        )
    )
    return (
        extend(daily_sketches, age="explode(sequence(0, 6))")
        .groupBy(*named(tx_date="date_add(day, age)"))
        .agg(
            *named(
                n_tx="max(IF(age = 0, n, NULL))",
                accounts="max(IF(age = 0, hll_sketch_estimate(active), NULL))",
                accounts_7d="hll_sketch_estimate(hll_union_agg(active))",
                rejected_accounts_7d="hll_sketch_estimate(hll_union_agg(rejected))",
            )
        )
        .where("n_tx IS NOT NULL")
    )


def _compute_exact_counts(df: DataFrame) -> DataFrame:
    """Return one row with the row count ``n`` and each column's ``filled_<i>`` and ``distinct_<i>``.

    With one ``count(DISTINCT)`` per column, Spark would store a key and a counter for every column
    per distinct value. Unpivoting needs only a column index, one field per type and one counter.
    """
    integer_casts = {
        name: f"{_INTEGER_CONVERTERS[dtype]}({name})"
        for name, dtype in df.dtypes
        if dtype in _INTEGER_CONVERTERS
    }
    df, column_indices, cases_by_type = (
        extend(df, **integer_casts),
        range(len(df.columns)),
        {},
    )
    for i, (name, dtype) in enumerate(df.dtypes):
        cases_by_type.setdefault(dtype, []).append(f"WHEN {i} THEN {name}")
    fields = {
        f"field_{i}": f"CASE place {' '.join(cases)} END"
        for i, cases in enumerate(cases_by_type.values())
    }
    value_counts = (
        extend(df, place=f"explode({array_of(column_indices)})")
        .groupBy("place", *named(**fields))
        .agg(*named(copies="count(*)"))
    )
    is_not_null = " OR ".join(f"{field} IS NOT NULL" for field in fields)
    counts = {"n": "coalesce(sum(IF(place = 0, copies, 0)), 0)"}
    for i in column_indices:
        counts[f"filled_{i}"] = (
            f"coalesce(sum(IF(place = {i} AND is_filled, copies, 0)), 0)"
        )
        counts[f"distinct_{i}"] = f"count_if(place = {i} AND is_filled)"
    return extend(value_counts, is_filled=is_not_null).agg(*named(**counts))


def _estimate_counts(df: DataFrame) -> DataFrame:
    """Return the same columns as ``_compute_exact_counts``, with approximate distinct counts."""
    counts, sketches = {"n": "count(*)"}, {}
    for i, column in enumerate(df.columns):
        counts[f"filled_{i}"], sketches[f"distinct_{i}"] = (
            f"count({column})",
            _sketch_agg_sql(column),
        )
    sums = {name: f"coalesce(sum({name}), 0)" for name in counts}
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in sketches
    }
    return (
        group_for_partial_sketches(df)
        .agg(*named(**counts, **sketches))
        .agg(*named(**sums, **estimates))
    )


def _sketch_agg_sql(expr: str) -> str:
    """Build a SQL aggregate for an HLL sketch of ``expr``.

    Values are hashed first to support any type and to count empty strings, which HLL would skip.
    """
    return f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS})"
