"""Structured Streaming jobs: online validation, alerts, health metrics and live profiles.

Compliance jobs must not drop late data, so none of them sets a watermark. Deduplication and running
aggregates use Spark's state store, which should be RocksDB on a cluster. All outputs are plain
Parquet: Spark's file sink, one directory per batch, or a ``change_log``. Writes are idempotent, so
replaying a batch after a restart does not change the results.

Each ``start_`` function takes a streaming DataFrame and an output directory, which also holds the
stream's checkpoint. The matching ``read_`` function returns the job's output so far.
"""
