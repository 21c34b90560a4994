"""Data quality checks on input feeds: schema problems, duplicates and count reconciliation."""

from pyspark.sql import DataFrame

from ledgersieve.functions import clock, money
from ledgersieve.functions.parsing import is_blank
from ledgersieve.functions.sql import array_of, extend, literal, named, quoted
from ledgersieve.operators.normalize import with_typed_values
from ledgersieve.operators.rules import list_schema_problems
from ledgersieve.operators.skew import join_lookup_table
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER, FIELDS, STATUSES


def count_schema_problems(
    transactions: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Count missing and invalid values per checked field, with its most frequent invalid value."""
    problems = list_schema_problems(policy, dict(transactions.dtypes))
    entries = []
    for field, kind, condition in problems:
        raw_value = "NULL" if kind == "missing" else quoted(field)
        entry = f"named_struct('field', {literal(field)}, 'text', string({raw_value}))"
        entries.append(f"IF({condition}, {entry}, NULL)")
    row_problems = with_typed_values(transactions).select(
        *named(found=f"array({', '.join(entries)})")
    )
    counts = (
        row_problems.selectExpr("inline(found)")
        .where("field IS NOT NULL")
        .groupBy("field", "text")
        .agg(*named(n="count(*)"))
    )
    fields = array_of(dict.fromkeys(problem.field for problem in problems))
    zero_counts = transactions.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode({fields})", "string(NULL)", "0L"
    )
    most_frequent = "min(IF(text IS NULL, NULL, struct(-n AS rarity, text)))"
    agg_exprs = named(
        missing="sum(IF(text IS NULL, n, 0))",
        invalid="sum(IF(text IS NULL, 0, n))",
        top_invalid_text=f"{most_frequent}.text",
        top_invalid_n=f"coalesce(-{most_frequent}.rarity, 0)",
    )
    return counts.union(zero_counts).groupBy("field").agg(*agg_exprs)


def find_duplicate_transactions(results: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs with their version count and first and last status.

    ``repeated_amount`` is the total amount of all deliveries after the first.
    """
    rows_with_id = results.where(f"NOT {is_blank('transaction_id')}")
    duplicate_ids = (
        rows_with_id.groupBy("transaction_id")
        .agg(
            *named(
                deliveries="count(*)",
                first_ingest_seq="min(ingest_seq)",
                last_ingest_seq="max(ingest_seq)",
            )
        )
        .where("deliveries > 1")
    )
    # Duplicates are rare, so finding them on two columns leaves few rows to compare on all fields.
    duplicates = join_lookup_table(
        results, duplicate_ids, ["transaction_id"], ARRIVAL_ORDER
    )
    is_first = "ingest_seq = first_ingest_seq"
    is_last = "ingest_seq = last_ingest_seq"
    # Encode statuses as integers, since a string buffer would force a sort-based aggregation.
    statuses = array_of(STATUSES)
    status_index = f"int(array_position({statuses}, validation_status))"
    group_cols = ("transaction_id", "deliveries", "first_ingest_seq", "last_ingest_seq")
    versions = duplicates.groupBy(*group_cols, *FIELDS[1:]).agg(
        *named(
            first=f"max(IF({is_first}, {status_index}, NULL))",
            last=f"max(IF({is_last}, {status_index}, NULL))",
            repeated=money.total(
                f"IF({is_first}, 0, {money.finite_positive_or_zero('amount')})"
            ),
        )
    )
    agg_exprs = {
        "first_status": f"element_at({statuses}, max(first))",
        "last_status": f"element_at({statuses}, max(last))",
        "repeated_amount": money.value(money.sum_money("repeated")),
    }
    summary = versions.groupBy(*group_cols).agg(
        *named(versions="count(*)", **agg_exprs)
    )
    return summary.select(
        "transaction_id",
        "deliveries",
        "versions",
        "first_ingest_seq",
        "last_ingest_seq",
        *agg_exprs,
    )


def reconcile_daily_counts(
    transactions: DataFrame, policy: Policy = SHIPPED
) -> DataFrame:
    """Return account-days where the sender's transaction count differs from the observed count.

    ``missed_frequency_rule`` flags those where only the observed count would trigger that rule.
    """
    account_days = (
        transactions.where("account_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("account_id", *named(tx_date=clock.utc_date("timestamp")))
        .agg(
            *named(
                observed_tx="count(DISTINCT transaction_id) + count_if(transaction_id IS NULL)",
                supplied_tx="max(daily_tx_count)",
                age="min(account_age_days)",
            )
        )
    )
    max_tx = literal(policy.max_daily_tx)
    max_age = literal(policy.new_account_max_age_days)
    missed = f"observed_tx > {max_tx} AND age < {max_age} AND (supplied_tx > {max_tx}) IS NOT TRUE"
    mismatches = account_days.where("NOT observed_tx <=> supplied_tx")
    return extend(mismatches, missed_frequency_rule=f"({missed}) IS TRUE").drop("age")
