"""Table validation: one result per row, with the input columns unchanged.

The functions differ in the value checked against the daily limit: the account's running total, the
row's own amount, or an externally supplied total. Each adds ``validation_status``,
``violated_rules``, ``violation_count`` and ``rules_evaluated``, plus the ``violations`` array if
``reasons`` is set. If ``unreadable`` names a boolean column, the rows it flags get the status
ERROR and skip all rules. An input column called ``violations`` is renamed to
``__input_violations``, and its name is restored when the results are saved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ledgersieve.functions.sql import extend, literal, named, quoted
from ledgersieve.operators.chain import HITS, RuleChain, build_violation_struct
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.skew import skew_join
from ledgersieve.operators.totals import DAY_TOTAL, with_arrival_total, with_day_total
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import (
    ARRIVAL_ORDER,
    FIELDS,
    RENAMED_INPUT_PREFIX,
    VIOLATIONS_TYPE,
)
from ledgersieve.sizing import is_small
from ledgersieve.storage import materialize

TRANSACTION_AMOUNT = typed("amount")


def validate(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    *,
    order: Sequence[str] | None = None,
    within: Sequence[str] = (),
    unreadable: str | None = None,
    total_as: str | None = None,
    reasons: bool = True,
) -> DataFrame:
    """Validate every transaction, applying the daily limit to its account's daily running total.

    ``order`` names unique columns that break timestamp ties. It defaults to ``ingest_seq``; a table
    without that column is ordered by its fields, nulls last, and exact duplicates accumulate
    sequentially. ``within`` lists extra partition keys for the totals. ``total_as`` names an output
    column for the total.
    """
    chain = RuleChain(policy, transactions)
    df = transactions
    if order is None and set(ARRIVAL_ORDER) <= set(transactions.columns):
        order = ARRIVAL_ORDER
    elif order is None:
        df = _with_content_sort_key(transactions)
        order = ["__content", "__copy"]
    evaluated_df = chain.judged(with_day_total(chain.screened(df), order, within))
    extra_cols = {total_as: DAY_TOTAL} if total_as else {}
    return build_results(
        chain, evaluated_df, extra_cols, unreadable=unreadable, reasons=reasons
    )


def validate_alone(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    *,
    supplied_total: str | None = None,
    unreadable: str | None = None,
    reasons: bool = True,
) -> DataFrame:
    """Validate each transaction independently. Needs no shuffle and supports streaming input.

    The daily limit applies to the ``supplied_total`` column, which already includes the
    transaction. If that is absent, null or NaN, it applies to the row's own amount.
    """
    chain = RuleChain(policy, transactions)
    total_sql = (
        _total_or_amount_sql(quoted(supplied_total))
        if supplied_total
        else TRANSACTION_AMOUNT
    )
    evaluated_df = chain.judged(chain.screened(), total_sql)
    return build_results(
        chain, evaluated_df, {}, unreadable=unreadable, reasons=reasons
    )


def validate_in_arrival_order(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    *,
    opening: DataFrame | None = None,
    busiest: int | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    unreadable: str | None = None,
    reasons: bool = True,
) -> DataFrame:
    """Validate each transaction using the daily total as of its arrival, ``daily_accumulated_usd``.

    ``opening`` holds the totals of earlier batches, as returned by ``compute_account_day_totals``.
    ``busiest``, the maximum row count per account-day, allows hot key detection to be skipped.
    """
    chain = RuleChain(policy, transactions)
    evaluated_df = chain.judged(
        with_arrival_total(chain.screened(), order, opening, busiest)
    )
    extra_cols = {"daily_accumulated_usd": DAY_TOTAL}
    return build_results(
        chain, evaluated_df, extra_cols, unreadable=unreadable, reasons=reasons
    )


def validate_with_totals(
    transactions: DataFrame,
    supplied_totals: DataFrame,
    policy: Policy = SHIPPED,
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
    reasons: bool = True,
) -> DataFrame:
    """Validate using daily totals supplied by an external system for each ``transaction_id``.

    Totals are deduplicated by latest ``supplied_at``, then by highest value. Rows without a total
    fall back to their own amount. ``total_used`` and ``total_source`` record which was applied.
    """
    latest_totals = (
        supplied_totals.where("transaction_id IS NOT NULL")
        .where("daily_accumulated_usd IS NOT NULL AND NOT isnan(daily_accumulated_usd)")
        .groupBy("transaction_id")
        .agg(
            *named(
                __claim="max(struct(supplied_at, daily_accumulated_usd AS figure)).figure"
            )
        )
    )
    chain = RuleChain(policy, transactions)
    joined_df = skew_join(
        chain.screened(), latest_totals, ["transaction_id"], order, "left"
    )
    extra_cols = {
        "total_used": DAY_TOTAL,
        "total_source": "IF(__claim IS NULL, 'own_amount', 'supplied')",
    }
    return build_results(
        chain,
        chain.judged(joined_df, _total_or_amount_sql("__claim")),
        extra_cols,
        reasons=reasons,
    )


def decisions(transactions: DataFrame, policy: Policy = SHIPPED) -> DataFrame:
    """Validate each transaction independently and report which rule determined its status.

    ``decided_by`` is the first reported rule that rejects, else the first that requires review.
    ``reject_violations`` and ``review_violations`` count the reported rules for each action.
    """
    chain = RuleChain(policy, transactions)
    evaluated_df = extend(
        chain.judged(chain.screened(), TRANSACTION_AMOUNT),
        __rejects=f"{chain.reported()} & {literal(chain.rejecting)}",
        __reviews=f"{chain.reported()} & {literal(~chain.rejecting)}",
    )
    deciding_mask = "IF(__rejects != 0, __rejects, __reviews)"
    when_clauses = " ".join(
        f"WHEN {chain.has(rule_id, deciding_mask)} THEN {literal(rule_id)}"
        for rule_id in chain.bits
    )
    extra_cols = {
        "decided_by": f"CASE {when_clauses} END",
        "reject_violations": "bit_count(__rejects)",
        "review_violations": "bit_count(__reviews)",
    }
    return build_results(chain, evaluated_df, extra_cols, reasons=False)


def screen(
    transactions: DataFrame,
    rule_id: str,
    policy: Policy = SHIPPED,
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return rows that violate one rule in isolation, with its ID, severity, message and field."""
    rules = {rule.rule_id: rule for rule in RuleChain(policy, transactions).rules}
    if rule_id not in rules:
        raise ValueError(f"unknown rule {rule_id!r}; the chain has {', '.join(rules)}")
    rule = rules[rule_id]
    df = with_typed_values(transactions)
    if rule.needs_day_total:
        df = with_day_total(df, order)
    violating_df = df.withColumns(rule.computed).where(rule.condition)
    annotated_df = violating_df.withColumn("__violation", build_violation_struct(rule))
    return annotated_df.selectExpr(*map(quoted, transactions.columns), "__violation.*")


def build_results(
    chain: RuleChain,
    evaluated_df: DataFrame,
    extra_cols: dict[str, str],
    *,
    reasons: bool,
    unreadable: str | None = None,
    enabled: str | None = None,
    violations: Column | None = None,
) -> DataFrame:
    """Select the chain's input columns, ``extra_cols`` and the validation result columns.

    ``enabled`` and ``violations`` are overrides for rows evaluated under different policies.
    """
    result_cols = chain.verdict(enabled)
    if unreadable:
        is_unreadable = quoted(unreadable)
        evaluated_df = extend(evaluated_df, **{HITS: f"IF({is_unreadable}, 0, {HITS})"})
        result_cols["validation_status"] = (
            f"IF({is_unreadable}, 'ERROR', {result_cols['validation_status']})"
        )
        result_cols["rules_evaluated"] = (
            f"IF({is_unreadable}, 0, {result_cols['rules_evaluated']})"
        )
    added_cols = {**extra_cols, **result_cols}
    passthrough_cols = {}
    for name, dtype in chain.transactions.dtypes:
        if reasons and name.lower() == "violations":
            if dtype != VIOLATIONS_TYPE:
                passthrough_cols[RENAMED_INPUT_PREFIX + name] = quoted(name)
        elif name not in added_cols:
            passthrough_cols[name] = quoted(name)
    columns = named(**passthrough_cols, **added_cols)
    if reasons:
        violations_col = chain.violations() if violations is None else violations
        evaluated_df = evaluated_df.withColumn("__violations", violations_col)
        columns += named(violations="__violations")
    return evaluated_df.select(*columns)


def _with_content_sort_key(transactions: DataFrame) -> DataFrame:
    """Add a sort key of the schema fields in order, nulls last, followed by the other columns.

    Exact duplicates may sort in any order. In a large table, rows also get materialized unique IDs
    so that a large group of duplicates can be split into slices.
    """
    fields = [quoted(name) for name in FIELDS if name in transactions.columns]
    other_cols_sql = ", ".join(
        quoted(name) for name in transactions.columns if name not in FIELDS
    )
    keys = [key for field in fields for key in (f"{field} IS NULL", field)]
    sort_key = f"struct({', '.join([*keys, f'to_json(struct({other_cols_sql}))'])})"
    if is_small(transactions):
        return extend(transactions, __content=sort_key, __copy="0L")
    indexed_df = materialize(
        extend(transactions, __copy="monotonically_increasing_id()")
    )
    return extend(indexed_df, __content=sort_key)


def _total_or_amount_sql(total_sql: str) -> str:
    return f"coalesce(nanvl({total_sql}, NULL), {TRANSACTION_AMOUNT})"
