"""Test that prefiltered joins match regular joins and keep most rows out of the shuffle."""

from pyspark.sql import functions as F

from ledgersieve.llm.sieve import inner_join, split_by_membership, without
from tests.llm.support import create_partitioned_df, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 10)
    candidates_df, unmatched_df = split_by_membership(
        spark.range(50_000).selectExpr("int(id) AS n"), F.col("n"), keys_df
    )
    candidate_keys = [n for (n,) in collect_rows(candidates_df)]
    assert set(candidate_keys) >= set(range(0, 50_000, 10))
    assert len(candidate_keys) < 5_500
    assert unmatched_df.count() == 50_000 - len(candidate_keys)


def test_joins_are_exact_with_nulls_duplicates_and_clashing_columns(either_session):
    numbers = [*range(200), 6, 7, None]
    df = create_partitioned_df(either_session, "n int", [(n,) for n in numbers])
    df = with_clashing_columns(df, "word", "bits", "__key")
    keys_df = create_partitioned_df(
        either_session, "n bigint", [(n,) for n in (*range(0, 300, 3), None)]
    )
    all_rows = [(n, "clash", "clash", "clash") for n in numbers]
    matched_rows = [row for row in all_rows if row[0] is not None and row[0] % 3 == 0]
    assert_same_rows(collect_rows(inner_join(df, keys_df, "n")), matched_rows)
    unmatched_rows = [row for row in all_rows if row not in matched_rows]
    assert_same_rows(collect_rows(without(df, F.col("n"), keys_df)), unmatched_rows)
    assert_same_rows(collect_rows(without(df, F.col("n"), keys_df.limit(0))), all_rows)
