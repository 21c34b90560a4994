"""Streaming review alerts over 24-hour sliding windows that start every UTC hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions.sql import named
from ledgersieve.operators.reports import (
    TOLERATED_REVIEWS,
    review_alerts,
    aggregate_reviews,
)
from ledgersieve.streaming import change_log


def start_review_alerts(
    results: DataFrame,
    output: str,
    tolerated: int = TOLERATED_REVIEWS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each account and window with more than ``tolerated`` reviews."""
    windowed_df = aggregate_reviews(
        results, F.window("timestamp", "24 hours", "1 hour"), "account_id"
    )
    window_cols = named(window_start="window.start", window_end="window.end")
    alerts_df = (
        review_alerts(windowed_df, tolerated).select(*window_cols, "*").drop("window")
    )
    return change_log.start(alerts_df, output, "alerts", every)


def read_review_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest alert for each window and account, including windows that are still open."""
    keys = ["window_start", "window_end", "account_id"]
    return change_log.current(spark.read.parquet(f"{output}/alerts"), keys)
