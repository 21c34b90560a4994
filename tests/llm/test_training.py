"""Test bounded sampling of training data, using synthetic texts."""

from collections import Counter

from pyspark.sql import functions as F

from ledgersieve.llm.training import bounded_sample
from tests.support import collect_rows


def test_duplicates_do_not_change_sample(spark):
    def collect_sample(df) -> list[tuple]:
        return sorted(
            collect_rows(bounded_sample(df, 100, F.col("text"), F.col("lang")))
        )

    distinct_df = spark.range(400).selectExpr(
        "IF(id < 200, 'ab', 'ba') AS lang", "'t' || id AS text"
    )
    duplicates_df = spark.range(1_000_000).selectExpr("'ab' AS lang", "'t0' AS text")
    actual = collect_sample(distinct_df.union(duplicates_df))
    assert Counter(lang for lang, _ in actual) == {"ab": 50, "ba": 50}
    assert actual == collect_sample(distinct_df)
