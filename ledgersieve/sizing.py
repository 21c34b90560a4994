"""Size checks for choosing between query plans. The choice never affects results.

Two session settings control the thresholds:

``spark.ledgersieve.sliceRows``
    the maximum number of rows from one group that a task processes before the group is split;
``spark.ledgersieve.broadcastRows``
    the maximum number of rows in a computed lookup table for it to be broadcast.
"""

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgersieve.storage import Location, materialize

SLICE_ROWS_SETTING = "spark.ledgersieve.sliceRows"
BROADCAST_ROWS_SETTING = "spark.ledgersieve.broadcastRows"

# For up to this many Parquet files, read row counts from the footers to avoid launching a job.
_MAX_FOOTERS = 32
# Tables larger than sliceRows times this many bytes are treated as large without a row count.
_LARGE_BYTES_PER_ROW = 1024

_MAX_BROADCAST_BYTES = 64 << 20
_SKETCH_GROUPS = 256


def slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "250000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a computed table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "100000"))


def get_largest_input_rows(df: DataFrame) -> int:
    """Return the row count of the largest input table of ``df``, without reading any columns."""
    return max(_count_rows(df.sparkSession, plan) for plan in _get_input_plans(df))


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the stored size in bytes of the largest input table of ``df``."""
    return max(int(plan.stats().sizeInBytes()) for plan in _get_input_plans(df))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a splittable file that Spark assigns to one task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether each input of ``df`` fits in a single task, making skew irrelevant."""
    max_rows = slice_rows(df.sparkSession)
    return (
        get_largest_input_bytes(df) <= max_rows * _LARGE_BYTES_PER_ROW
        and get_largest_input_rows(df) <= max_rows
    )


def stage_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for multiple passes, unless recomputing it is cheaper."""
    return df if is_small(df) else materialize(df)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition ``df`` so a write partitioned by ``partition_col`` produces few files per value.

    Partitions too large for one task are split. A small table is distributed across the cores
    instead of being coalesced into one task, since file creation dominates its write time.
    """
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def group_for_partial_sketches(df: DataFrame, *keys: str) -> GroupedData:
    """Group for the first stage of a two-stage aggregation, so no task merges every sketch."""
    bucketed_df = df.withColumn(
        "__sketch_group", F.spark_partition_id() % _SKETCH_GROUPS
    )
    return bucketed_df.groupBy(*keys, "__sketch_group")


def materialize_small_table(df: DataFrame) -> DataFrame:
    """Materialize a small table on the driver. The caller must ensure its row count is bounded."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Return ``df`` materialized with a broadcast hint, or None if it is too large."""
    spark = df.sparkSession
    max_rows = get_max_broadcast_rows(spark)
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > _MAX_BROADCAST_BYTES:
        return None
    return F.broadcast(spark.createDataFrame(arrow_table, df.schema))


def stage_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join, with a broadcast hint if it fits the row and byte limits."""
    df = materialize(df)
    within_byte_limit = get_largest_input_bytes(df) <= _MAX_BROADCAST_BYTES
    within_row_limit = df.count() <= get_max_broadcast_rows(df.sparkSession)
    return F.broadcast(df) if within_byte_limit and within_row_limit else df


def _get_input_plans(df: DataFrame) -> list[JavaObject]:
    """Return the leaf nodes of the analyzed plan of ``df``, one for each table it reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _count_rows(spark: SparkSession, plan: JavaObject) -> int:
    statistics = plan.stats()
    if statistics.rowCount().isDefined():
        return int(statistics.rowCount().get())
    source_format = (
        plan.relation().toString() if plan.nodeName() == "LogicalRelation" else None
    )
    if (
        source_format == "parquet"
        and len(files := plan.relation().inputFiles()) <= _MAX_FOOTERS
    ):
        return sum(Location(spark, unquote(file)).parquet_rows() for file in files)
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return dataset_cls.ofRows(spark._jsparkSession, plan).count()
