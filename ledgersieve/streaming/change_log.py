"""Upserts on plain Parquet using an append-only change log: each batch appends its changed rows.

The current row for a key is the one from the latest batch. A replayed batch appends identical rows
that do not affect the result, so the log needs no commit protocol or recovery step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions.clock import day_order
from ledgersieve.functions.sql import extend, literal
from ledgersieve.sources.daily_table import (
    DAY_PARTITION_COLUMN,
    list_day_partitions,
    read_day_partitions,
)
from ledgersieve.storage import Location
from ledgersieve.streaming import batches


def start(
    aggregates: DataFrame,
    output: str,
    name: str,
    every: str | None,
    day: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging its changes to ``<output>/<name>``."""

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        append(changes, f"{output}/{name}", batch_id, day)

    return batches.start(aggregates, output, process_batch, every, mode="update")


def append(
    changes: DataFrame, path: str, batch_id: int, day: str | None = None
) -> None:
    """Append a batch's rows to the log, partitioned by the SQL date expression ``day`` if given."""
    entries_df = extend(changes, batch=literal(batch_id))
    if day is None:
        entries_df.write.parquet(path, "append")
    else:
        partitioned_df = extend(
            entries_df, **{DAY_PARTITION_COLUMN: f"string({day})"}
        ).hint("rebalance", DAY_PARTITION_COLUMN)
        partitioned_df.write.parquet(path, "append", DAY_PARTITION_COLUMN)


def read_days(
    spark: SparkSession,
    path: str,
    schema: str,
    wanted: Callable[[tuple[int, ...]], bool] = lambda day: True,
) -> DataFrame:
    """Read the day partitions whose ``day_order`` tuple satisfies the predicate ``wanted``."""
    log_dir = Location(spark, path)
    days = [day for day in list_day_partitions(log_dir) if wanted(day_order(day))]
    return read_day_partitions(log_dir, f"{schema}, batch bigint", days)


def current(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key."""
    values = F.struct(
        *(name for name in entries_df.columns if name not in (*keys, "batch"))
    )
    return (
        entries_df.groupBy(*keys)
        .agg(F.max_by(values, "batch").alias("row"))
        .select(*keys, "row.*")
    )
