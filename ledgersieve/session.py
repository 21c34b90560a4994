"""SparkSession helpers and recommended settings. The jobs also work with any other session."""

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from ledgersieve.storage import Location, create_scratch_folder

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which many custom rules could produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default INT96, this type has statistics, so time range filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, Spark launches one listing task per file in a micro-batch.
    LISTING_TASKS_SETTING: "200",
    # The streaming queries never evict keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PACKAGE_ARCHIVE = "ledgersieve-tasks.zip"
_package_lock = threading.Lock()


def get_session(app_name: str = "ledgersieve") -> SparkSession:
    """Get or create the session, applying recommended settings the deployment has not set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    deployment_conf = spark.sparkContext.getConf()
    for setting, value in RECOMMENDED_SETTINGS.items():
        if not deployment_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors even if it is installed only on the driver."""
    sc = spark.sparkContext
    package = Path(__file__).parent
    with _package_lock:
        # If the package is not a directory, spark-submit has already distributed it as an archive.
        if not package.is_dir() or any(
            f.endswith(_PACKAGE_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        target = (
            Location(spark, create_scratch_folder(spark, "package")) / _PACKAGE_ARCHIVE
        )
        target.create(buffer.getvalue())
        sc.addPyFile(target.uri)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, leaving it unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for setting, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(setting) != value:
            session.conf.set(setting, value)
    return session
