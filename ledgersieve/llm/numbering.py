"""Assign global row numbers without shuffling all rows into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.sql import named
from ledgersieve.storage import materialize

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition id above.
_PARTITION_SHIFT = 33


def with_row_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a global, 0-based row ``number``. The ``order_by`` columns must form a unique key."""
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("number", F.monotonically_increasing_id())
    ).withColumn("partition", F.shiftright("number", _PARTITION_SHIFT))
    stats_df = sorted_df.groupBy("partition").agg(
        *named(rows="count(*)", low="min(number)")
    )
    # The unpartitioned window is safe because its input has only one row per partition.
    preceding_rows = F.sum("rows").over(Window.orderBy("partition")) - F.col("rows")
    offsets_df = stats_df.select(
        "partition", (preceding_rows - F.col("low")).alias("shift")
    )
    return (
        sorted_df.join(F.broadcast(materialize(offsets_df)), "partition")
        .withColumn("number", F.col("number") + F.col("shift"))
        .drop("partition", "shift")
    )
