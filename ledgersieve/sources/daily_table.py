"""A Parquet table partitioned by day, with crash-safe overwrites of multiple partitions.

Spark's built-in overwrite deletes a partition before moving the new one in, so a job that fails in
between loses that day. Here the new partitions are written to a staging directory, along with a
small commit marker holding the job's metadata. Renaming that directory to ``_pending`` commits the
update. Its partitions then replace the old ones; if the writer fails, the next one finishes this.

Any Spark reader can open the table. It requires a single writer and a file system with atomic
directory renames. Nothing is deleted: replaced partitions are archived in ``_replaced``.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersieve.functions.sql import extend, is_in
from ledgersieve.sizing import repartition_for_write
from ledgersieve.storage import Location, materialize, make_timestamped_name

DAY_PARTITION_COLUMN = "filed_day"

_MARKER, _PENDING = "_applied.json", "_pending"


class DailyTable:
    """A day-partitioned table at ``path``. Writers pass ``day``, the SQL partition expression."""

    def __init__(self, spark: SparkSession, path: str, day: str | None = None):
        self.spark, self.day = spark, day
        self._root = Location(spark, path)
        if (self._root / _PENDING).exists():
            if day is None:
                raise OSError(
                    f"an update of {path} is unfinished; its job must end or run again"
                )
            self._swap_in()
        self._marker = _read_marker(self._root)

    @property
    def exists(self) -> bool:
        return self._marker["updates"] > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata accumulated from all committed updates."""
        return self._marker["notes"]

    @property
    def days(self) -> list[str]:
        return list_day_partitions(self._root)

    def times_written(self) -> dict[str, int]:
        """Return the last modification time of each day partition."""
        return {
            day: (self._root / f"{DAY_PARTITION_COLUMN}={day}").modified()
            for day in self.days
        }

    def touched_by(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[list[str], DataFrame]:
        """Return the existing partitions that ``rows`` map to, and the matching rows' ``keys``.

        Both are computed in one pass over ``rows``. A key appears once per partition it affects.
        """
        if not (days := self.days):
            return [], rows.select(*keys).limit(0)
        matched_df = extend(rows, **{DAY_PARTITION_COLUMN: self.day}).where(
            is_in(DAY_PARTITION_COLUMN, days)
        )
        keys_df = materialize(matched_df.select(DAY_PARTITION_COLUMN, *keys).distinct())
        affected_days = [
            day for (day,) in keys_df.select(DAY_PARTITION_COLUMN).distinct().collect()
        ]
        return affected_days, keys_df.drop(DAY_PARTITION_COLUMN)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given day partitions, or all of them by default."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self._root.path}")
        schema = StructType.fromJson(self._marker["schema"])
        return read_day_partitions(
            self._root, schema, self.days if days is None else days
        )

    def replace(
        self, rows: DataFrame | None = None, kept: DataFrame | None = None, **notes: Any
    ) -> None:
        """Overwrite the partitions in ``rows`` and ``kept``, committing ``notes`` as metadata.

        Rows in ``kept`` are read directly from the table, so they need no shuffle by day.
        """
        input_dfs = [
            extend(df, **{DAY_PARTITION_COLUMN: self.day})
            for df in (rows, kept)
            if df is not None
        ]
        if rows is not None:
            input_dfs[0] = repartition_for_write(input_dfs[0], DAY_PARTITION_COLUMN)
        combined_df = reduce(DataFrame.unionByName, input_dfs)
        staging_dir = self._root.draft()
        combined_df.write.partitionBy(DAY_PARTITION_COLUMN).parquet(staging_dir.path)
        marker = {
            "updates": self._marker["updates"] + 1,
            "schema": combined_df.drop(DAY_PARTITION_COLUMN).schema.jsonValue(),
            "notes": {**self.notes, **notes},
        }
        (staging_dir / _MARKER).create_text(json.dumps(marker))
        if _read_marker(self._root)["updates"] != self._marker["updates"]:
            raise OSError(f"another job has updated {self._root.path} meanwhile")
        staging_dir.move_to(self._root / _PENDING)
        self._swap_in()
        self._marker = marker

    def _swap_in(self) -> None:
        pending_dir = self._root / _PENDING
        archive_dir = self._root / f"_replaced/{make_timestamped_name('days')}"
        archive_dir.make_folder()
        for name in pending_dir.children():
            if (target := self._root / name).exists():
                target.move_to(archive_dir / name)
            (pending_dir / name).move_to(target)
        pending_dir.move_to(archive_dir / _PENDING)


def list_day_partitions(table_dir: Location) -> list[str]:
    """List the day partition values under ``table_dir``."""
    prefix = f"{DAY_PARTITION_COLUMN}="
    return [
        name.removeprefix(prefix)
        for name in table_dir.children()
        if name.startswith(prefix)
    ]


def read_day_partitions(
    table_dir: Location, schema: StructType | str, days: Iterable[str]
) -> DataFrame:
    """Read the given partitions by path. Unlike a filter, this avoids listing the whole table."""
    paths = [f"{table_dir.path}/{DAY_PARTITION_COLUMN}={day}" for day in days]
    return table_dir.spark.read.schema(schema).parquet(*paths)


def _read_marker(root: Location) -> dict[str, Any]:
    marker = root / _MARKER
    return (
        json.loads(marker.read_text())
        if marker.exists()
        else {"updates": 0, "notes": {}}
    )
