"""Helpers for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.session import distribute_package

# Intermediate arrays are tens of times larger than the text; at this size they fit in CPU cache.
CHUNK_SIZE = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a string or array column in chunks, as a scalar Arrow UDF."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in _chunk_ranges(batch, CHUNK_SIZE):
                yield func(batch[start:end])

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply_to_chunks, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, sized by the bytes in the ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_size)), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int, max_rows: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most ``chunk_size`` bytes of ``text``, plus up to one extra row."""
    for batch in batches:
        for start, end in _chunk_ranges(batch["text"], chunk_size):
            for offset in range(start, end, max_rows):
                yield batch[offset : min(offset + max_rows, end)]


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow`` on an integer key, but with low overhead for many small groups.

    ``func`` receives a batch of complete groups and their boundary offsets. The caller must ensure
    that every group is bounded in size.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            rows = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            keys = rows[key].to_numpy()
            offsets = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            pending_group = rows[offsets[-1] :]
            if len(offsets) > 1:
                yield from func(rows[: offsets[-1]], offsets)
        if pending_group is not None and len(pending_group):
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_groups, schema
    )


def struct_of(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.record_batch(fields).to_struct_array()


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the package to executors and lower the Arrow batch size unless already configured.

    Several copies of each batch are held off-heap, and Spark's default allows 64 MB per batch.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_SIZE)


def _chunk_ranges(column: pa.Array, chunk_size: int) -> Iterable[tuple[int, int]]:
    """Return row ranges of at most ``chunk_size`` bytes or elements, plus up to one extra row."""
    if not len(column):
        return ()
    is_list = pa.types.is_list(column.type)
    lengths = column.value_lengths() if is_list else pc.binary_length(column)
    chunk_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // chunk_size
    return pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(column)]
    )
