"""Helpers to start streams, write micro-batches idempotently, and replay tables as streams."""

import json
from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgersieve.functions.sql import array_of, extend, is_in, literal, quoted
from ledgersieve.session import clone_session
from ledgersieve.sizing import is_small
from ledgersieve.storage import Location, freeing_stages, create_scratch_folder

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def create_stream_writer(
    stream: DataFrame, output: str, every: str | None = None
) -> DataStreamWriter:
    """Create a writer with the trigger interval ``every``, or ``availableNow`` if it is unset."""
    # Without the checkpoint, batch IDs restart at 0 and the sinks would skip the new batches.
    existing_names = Location(stream.sparkSession, output).children()
    if existing_names and "checkpoint" not in existing_names:
        raise FileExistsError(
            f"{output} is neither empty nor holds this stream's checkpoint"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.trigger(**trigger).options(
        checkpointLocation=f"{output}/checkpoint"
    )


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each batch and cleans up its staging data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with freeing_stages():
            process_batch(batch_df, batch_id)

    return (
        create_stream_writer(stream, output, every)
        .outputMode(mode)
        .foreachBatch(process_with_cleanup)
        .start()
    )


def append_once(
    spark: SparkSession, path: str, batch_id: int, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the Parquet partition ``batch=<id>`` unless it already exists, and return its rows.

    The partition is committed atomically, so replaying a batch is a no-op.
    """
    batch_dir = Location(spark, f"{path}/batch={batch_id}")
    if batch_dir.exists():
        return spark.read.parquet(batch_dir.path)
    batch_df = compute()
    staging_dir = batch_dir.parent.draft()
    batch_df.write.parquet(staging_dir.path)
    staging_dir.move_to(batch_dir)
    return spark.read.schema(batch_df.schema).parquet(batch_dir.path)


def read_appended_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by ``append_once``."""
    return spark.read.parquet(path).drop("batch")


def list_batch_files(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Return the ``file_path`` of each file in a batch, for a stream with a single file source.

    Empty files produce no rows in the batch, so the paths come from the checkpoint's source log.
    """
    checkpoint = Location(spark, f"{output}/checkpoint")

    def get_next_log_offset(batch: int) -> int:
        if batch < 0:
            return 0
        offset = (checkpoint / f"offsets/{batch}").read_text().splitlines()[-1]
        return json.loads(offset)["logOffset"] + 1

    log_offsets = range(
        get_next_log_offset(batch_id - 1), get_next_log_offset(batch_id)
    )
    log_paths = [
        f"{checkpoint.path}/sources/0/{{{n},{n}.compact}}" for n in log_offsets
    ]
    files_df = spark.read.json(log_paths, "path string, batchId bigint")
    return files_df.where(is_in("batchId", log_offsets)).selectExpr("path AS file_path")


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, archive: str | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader without Spark's default one-week file age limit.

    If ``archive`` is given, processed files are moved there to keep the file listing small.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    return spark.readStream.schema(schema).options(**options)


def build_range_filters(df: DataFrame, order: str, num_ranges: int) -> list[str]:
    """Build SQL filters for roughly equal, consecutive ranges of the integer column ``order``."""
    column = quoted(order)
    quantiles = array_of(i / num_ranges for i in range(num_ranges))
    quantile_values = df.selectExpr(
        f"percentile_approx({column}, {quantiles}, {20 * num_ranges})"
    ).first()[0]
    bounds = [literal(bound) for bound in (quantile_values or [])[1:]]
    lower_filters = ["true", *(f"{column} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{column} <= {bound}" for bound in bounds), "true"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def replay(
    df: DataFrame,
    order: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = 3,
) -> str:
    """Feed a table to a streaming job in batches of ascending ``order``; return the output path.

    The job stops after each batch and restarts from its checkpoint, as it would under a scheduler.
    Use this to backtest a streaming job on historical data before it goes live.
    """
    return replay_streams([(df, order)], start_job, num_batches)


def replay_streams(
    tables: Sequence[tuple[DataFrame, str]],
    start_job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> str:
    """Like ``replay``, for a job with several input streams given as (table, order) pairs."""
    spark = tables[0][0].sparkSession
    if all(is_small(df) for df, _ in tables):
        # The state store writes one file per shuffle partition and batch; Spark never merges them.
        partition_counts = (
            int(spark.conf.get(_PARTITIONS_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        spark = clone_session(spark, {_PARTITIONS_SETTING: min(partition_counts)})
    replay_dir = Location(spark, create_scratch_folder(spark, "replay"))
    output = (replay_dir / "output").path
    input_dirs = [replay_dir / f"inbox-{i}" for i in range(len(tables))]
    streams, batches_by_stream = [], []
    for (df, order), input_dir in zip(tables, input_dirs, strict=True):
        input_dir.make_folder()
        streams.append(
            create_file_stream_reader(spark, df.schema).parquet(input_dir.path)
        )
        batches_by_stream.append(
            _write_replay_batches(
                df, order, num_batches, replay_dir / f"before-{input_dir.name}"
            )
        )
    for batch_index, batch_dirs in enumerate(zip_longest(*batches_by_stream)):
        for batch_dir, input_dir in zip(batch_dirs, input_dirs, strict=True):
            if batch_dir:
                batch_dir.move_to(input_dir / f"wave-{batch_index}")
        start_job(*streams, output).awaitTermination()
    return output


def _write_replay_batches(
    df: DataFrame, order: str, num_batches: int, staging_dir: Location
) -> list[Location]:
    """Write ``df`` as one directory per replay batch, and return the directories in order."""
    cases = [
        f"WHEN {condition} THEN {i}"
        for i, condition in enumerate(build_range_filters(df, order, num_batches))
    ]
    batched_df = extend(df, __wave=f"CASE {' '.join(cases)} END")
    batched_df.write.partitionBy("__wave").parquet(staging_dir.path)
    if batch_dirs := [
        batch_dir
        for i in range(num_batches)
        if (batch_dir := staging_dir / f"__wave={i}").exists()
    ]:
        return batch_dirs
    # Write one empty batch so that the job still creates its output tables.
    df.write.parquet((staging_dir / "empty").path)
    return [staging_dir / "empty"]
