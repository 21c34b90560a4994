"""Streaming jobs that validate CSV files from a drop folder, either per file or across files.

Each file name is processed once. If several deliveries of a name are pending, the one with the
lowest ``file_id`` is used and later ones are ignored. Files must appear atomically; a zero-byte
file has no records. Values of columns outside the twelve fields are kept in the ``extras`` list.

If ``archive`` is set, Spark moves processed files there, which keeps the directory listing short.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions import clock, parsing
from ledgersieve.functions.sql import extend, named
from ledgersieve.jobs.upkeep import merge_results
from ledgersieve.operators.skew import filter_by_matching_keys
from ledgersieve.operators.validation import validate
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import FIELDS
from ledgersieve.session import LISTING_TASKS_SETTING, clone_session
from ledgersieve.sources.archive import unpack_deliveries
from ledgersieve.sources.csv_files import (
    RECORD_ORDER,
    file_identity_exprs,
    read_csv_files,
)
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.results import serialize_results
from ledgersieve.storage import (
    Location,
    escape_glob_path,
    require_output_outside_source,
    create_scratch_folder,
    materialize,
)
from ledgersieve.streaming import batches

_LOG_COUNT_EXPRS = {
    "n_records": "count(validation_status)",
    "approved": "count_if(validation_status = 'APPROVED')",
    "review": "count_if(validation_status = 'REVIEW')",
    "rejected": "count_if(validation_status = 'REJECTED')",
    "errors": "count_if(validation_status = 'ERROR')",
}


def start_watching(
    spark: SparkSession,
    folder: str,
    output: str,
    policy: Policy = SHIPPED,
    every: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Append each new file's results and log its status counts. Totals are computed per file."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession

        def validate_batch() -> DataFrame:
            records = _read_records(files)
            validated = validate(
                records,
                policy,
                order=["record_no"],
                within=["file_name"],
                unreadable="malformed",
            )
            return serialize_results(validated.drop("file_path", "malformed"))

        results = batches.append_once(
            spark, f"{output}/results", batch_id, validate_batch
        )
        statuses = results.select("file_name", "validation_status")
        all_file_statuses = statuses.union(files.select("file_name", F.lit(None)))
        log_entries = all_file_statuses.groupBy("file_name").agg(
            *named(**_LOG_COUNT_EXPRS)
        )
        batches.append_once(spark, f"{output}/log", batch_id, lambda: log_entries)

    return _watch_folder(spark, folder, output, process_batch, every, archive)


def read_file_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed file name, with its record counts by status."""
    if Location(spark, f"{output}/log/batch=0").exists():
        return batches.read_appended_batches(spark, f"{output}/log")
    return spark.range(0).select(
        *named(file_name="string(id)", **dict.fromkeys(_LOG_COUNT_EXPRS, "id"))
    )


def read_file_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the results of all processed records, each with its file name."""
    return batches.read_appended_batches(spark, f"{output}/results")


def start_folder_results(
    spark: SparkSession,
    folder: str,
    output: str,
    policy: Policy = SHIPPED,
    every: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Maintain a single results table for all files.

    Daily totals span files, and late records can revise existing results.
    """

    def process_batch(files: DataFrame, batch_id: int) -> None:
        # Undated rows are never revised, so they are partitioned by batch and written once.
        partition_expr = f"coalesce(string(tx_date), 'undated-{batch_id}')"
        table = DailyTable(files.sparkSession, f"{output}/results", partition_expr)
        if batch_id > table.notes.get("batch_id", -1):
            new_records = materialize(_add_tx_date(_read_records(files)))
            validate_fn = partial(_validate_records, policy=policy)
            merge_results(
                table, new_records, validate_fn, RECORD_ORDER, batch_id=batch_id
            )

    return _watch_folder(spark, folder, output, process_batch, every, archive)


def read_folder_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the current results of all files, in the serialized format that the reports use."""
    table = DailyTable(spark, f"{output}/results")
    if table.exists:
        return table.read()
    empty_listing = spark.range(0).select(*named(file_path="string(id)"))
    return _validate_records(_add_tx_date(_read_records(empty_listing)), SHIPPED)


def replay_deliveries(
    deliveries: DataFrame,
    start_job: Callable[[SparkSession, str, str], StreamingQuery],
    num_batches: int = 3,
) -> str:
    """Replay archived deliveries into a watched folder, oldest first; return the output folder."""
    spark = deliveries.sparkSession
    session = clone_session(
        spark, {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    )
    scratch = create_scratch_folder(spark, "replay")
    folder = f"{scratch}/inbox"
    output = f"{scratch}/output"
    for range_filter in batches.build_range_filters(deliveries, "file_id", num_batches):
        unpack_deliveries(deliveries.where(range_filter), folder)
        start_job(session, folder, output).awaitTermination()
    return output


def _watch_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    process_files: Callable[[DataFrame, int], None],
    every: str | None,
    archive: str | None,
) -> StreamingQuery:
    """Call ``process_files`` with each batch's new files; a replayed batch gets the same files."""
    require_output_outside_source(spark, output, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen_files_path = f"{output}/files"

        def find_new_files() -> DataFrame:
            files = batches.list_batch_files(session, output, batch_id)
            named_files = extend(files, **file_identity_exprs("file_path"))
            first_path_agg = named(
                file_path="min(struct(file_id, file_path)).file_path"
            )
            first_deliveries = named_files.groupBy("file_name").agg(*first_path_agg)
            if batch_id == 0:
                return first_deliveries
            seen_files = filter_by_matching_keys(
                batches.read_appended_batches(session, seen_files_path),
                first_deliveries,
                ["file_name"],
            )
            return first_deliveries.join(seen_files, "file_name", "left_anti")

        process_files(
            batches.append_once(session, seen_files_path, batch_id, find_new_files),
            batch_id,
        )

    schema = "path string, modificationTime timestamp, length bigint, content binary"
    source = batches.create_file_stream_reader(spark, schema, archive).load(
        folder, "binaryFile"
    )
    return batches.start(source.select("path"), output, process_batch, every)


def _read_records(files: DataFrame) -> DataFrame:
    paths = (
        escape_glob_path(path)
        for (path,) in files.select("file_path").toLocalIterator()
    )
    return read_csv_files(files.sparkSession, paths, FIELDS, extras=True).drop(
        "record_text"
    )


def _add_tx_date(records: DataFrame) -> DataFrame:
    return extend(records, tx_date=clock.utc_date(parsing.instant("timestamp")))


def _validate_records(records: DataFrame, policy: Policy) -> DataFrame:
    return serialize_results(
        validate(records, policy, order=RECORD_ORDER, unreadable="malformed")
    )
