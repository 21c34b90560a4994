"""Split a table into contiguous shards of roughly equal byte size using global prefix sums.

Rows are range-partitioned and sorted, and each partition computes a cumulative sum of row sizes.
Adding the totals of preceding partitions gives each row a global byte offset, and the offsets are
split into equal ranges. No task processes more than its own partition.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.sql import quoted
from ledgersieve.llm.batches import map_batches
from ledgersieve.storage import save_table, materialize


def text_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one for the newline."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str], row_size: Column
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a gapless zero-based row index within the shard.

    Shards are contiguous in ``order_by`` order, nulls first. Each row is assigned by its byte
    midpoint, so a shard's size differs from the mean by at most one row's size. Some shards are
    empty if there are too few rows. Ties are broken by row content, and duplicate rows get separate
    slots. A ``row_size`` that is null or below 1 is treated as 1. Existing shard and slot columns
    are replaced. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    # The last sort key spreads heavily duplicated rows across partitions to avoid skew.
    sort_keys = [f"row.{quoted(name)}" for name in order_by] + ["content", "copy"]
    sorted_df = (
        df.select(
            F.struct("*").alias("row"),
            F.greatest(row_size, F.lit(1)).cast("bigint").alias("size"),
            F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
            F.monotonically_increasing_id().alias("copy"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row", "size", F.spark_partition_id().alias("part"))
    )
    schema = f"{sorted_df.schema.toDDL()}, bytes_before bigint, rows_before bigint"
    cumsum_df = materialize(map_batches(sorted_df, _cumsum_within_partition, schema))

    # Both broadcast tables are small: one row per partition and one row per shard, respectively.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = cumsum_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    partition_offsets = partition_totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(preceding_window), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias("first_row"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    doubled_midpoint_sql = "CAST(2 * (first_byte + bytes_before) + size AS decimal(20))"
    sharded_df = cumsum_df.join(F.broadcast(partition_offsets), "part").selectExpr(
        "row",
        f"int({doubled_midpoint_sql} * {num_shards} DIV (2 * all_bytes)) AS shard",
        "first_row + rows_before AS number",
    )
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    return sharded_df.join(F.broadcast(shard_offsets), "shard").selectExpr(
        "row.*", "shard", "number - first AS slot"
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the documents as Parquet, partitioned by ``shard``, and return the saved table."""
    return save_table(
        assign_shards(docs, num_shards, order_by, text_size()),
        path,
        partition_by="shard",
    )


def _cumsum_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    byte_offset = row_offset = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        with_offsets = batch.append_column(
            "bytes_before", byte_offset + sizes.cumsum() - sizes
        )
        yield with_offsets.append_column(
            "rows_before", row_offset + np.arange(len(sizes))
        )
        byte_offset += sizes.sum()
        row_offset += len(sizes)
