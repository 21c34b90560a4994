"""Utilities for scratch space and safe output replacement on the cluster's shared file system.

All operations use the session's Hadoop file systems, so any URI scheme that Spark can write to is
supported.
"""

import re
import tempfile
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created by ``materialize`` within the innermost ``freeing_stages`` block.
_staging_dirs: ContextVar[list["Location"]] = ContextVar("stages")


class Location:
    """A Hadoop path with the file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            self.path or "/"
        )
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    @property
    def parent(self) -> "Location":
        qualified_path = self._system.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop_path)

    def modified(self) -> int:
        """Return the modification time of the file or directory, in epoch milliseconds."""
        return self._system.getFileStatus(self._hadoop_path).getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        entries = self._system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def draft(self) -> "Location":
        """Return a unique staging path in this directory that Spark readers ignore."""
        return self / f"_draft-{uuid4().hex}"

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``; raise if the target already exists."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_rows(self) -> int:
        """Return the row count from a Parquet file's footer."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        input_file_class = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(input_file_class.fromPath(self._hadoop_path, hadoop_conf))
        ) as reader:
            return reader.getRecordCount()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically; raise if it already exists."""
        temp_file = self.parent.draft()
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Location(spark, root).make_temporary_folder(f"ledgersieve-{label}").path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch space, where it survives executor loss."""
    spark = df.sparkSession
    staging_dir = Location(spark, create_scratch_folder(spark, "stage"))
    _staging_dirs.get([]).append(staging_dir)
    df.write.parquet(f"{staging_dir.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{staging_dir.path}/rows")


@contextmanager
def freeing_stages() -> Iterator[None]:
    """On exit, delete the staging directories that ``materialize`` created within the block.

    A long-running job would otherwise accumulate them. Save any data that is needed afterwards
    before the block ends.
    """
    token = _staging_dirs.set(created_dirs := [])
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for staging_dir in created_dirs:
            staging_dir._system.cancelDeleteOnExit(staging_dir._hadoop_path)
            staging_dir._system.delete(staging_dir._hadoop_path, True)


def make_timestamped_name(name: str) -> str:
    """Append the current UTC time (for retention policies) and a unique suffix to ``name``."""
    return f"{name}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid4().hex[:8]}"


def replace_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write a new directory with ``write_fn`` and swap it in for any existing output.

    The existing output stays readable until the new one is complete. It is never deleted: it is
    archived in a sibling ``_replaced`` directory, subject to the operator's retention policy.
    Raises if the path contains anything other than Spark output.
    """
    target = Location(spark, path)
    if not target.exists():
        write_fn(target.path)
        return
    if not target.is_folder() or not all(map(_is_spark_output, target.children())):
        raise FileExistsError(f"{path} holds something other than earlier output")
    # Spark readers skip names that start with an underscore, unless they contain an equals sign.
    unique_name = make_timestamped_name(target.name.replace("=", "-"))
    staging_dir = target.parent / f"_incoming-{unique_name}"
    archive_dir = target.parent / "_replaced"
    write_fn(staging_dir.path)
    archive_dir.make_folder()
    target.move_to(archive_dir / unique_name)
    staging_dir.move_to(target)


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing any existing output, and return the written table."""
    spark = df.sparkSession
    replace_output(
        spark,
        path,
        lambda output_dir: df.write.parquet(output_dir, partitionBy=partition_by),
    )
    return spark.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise if a directory has no ``_SUCCESS`` marker. A single file counts as complete."""
    if Location(spark, path).is_folder() and not is_complete(spark, path):
        raise OSError(f"{path} is incomplete: it has no _SUCCESS marker")


def require_output_outside_source(
    spark: SparkSession, output: str, source: str
) -> None:
    """Refuse an output within the input folder, where the next run would read it as input."""
    if f"{Location(spark, output).uri}/".startswith(f"{Location(spark, source).uri}/"):
        raise ValueError(f"the output {output} lies within the input {source}")


def _is_spark_output(name: str) -> bool:
    return name.startswith(("part-", ".part-", "_", "._")) or "=" in name
