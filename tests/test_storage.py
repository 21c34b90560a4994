"""Tests for safe output overwrites and atomic table updates."""

import pytest

from ledgersieve import storage
from ledgersieve.functions.clock import day_order
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.results import read_results_table
from ledgersieve.streaming import change_log
from tests.support import create_df, collect_rows

SCHEMA = "day string, n bigint"


def test_save_table_overwrites_and_backs_up_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    storage.save_table(spark.range(5), path)
    assert storage.save_table(spark.range(2), path).count() == 2
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 5


def test_failed_overwrite_leaves_previous_output_readable(spark, tmp_path):
    path = str(tmp_path / "out")
    storage.save_table(spark.range(5), path)
    with pytest.raises(Exception, match="lost halfway"):
        storage.save_table(
            spark.range(1).where("raise_error('lost halfway') IS NULL"), path
        )
    assert read_results_table(spark, path).count() == 5


def test_save_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        storage.save_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_read_results_table_rejects_output_without_success_marker(spark, tmp_path):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(1).write.options(**no_marker_options).parquet(str(tmp_path / "out"))
    with pytest.raises(OSError, match="incomplete"):
        read_results_table(spark, str(tmp_path / "out"))


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert storage.create_scratch_folder(spark, "test").startswith(checkpoint_dir)


def test_cleanup_deletes_only_tables_materialized_inside_context(spark):
    outer_df = storage.materialize(spark.range(2))
    with storage.freeing_stages():
        inner_files = storage.materialize(outer_df).inputFiles()
    assert not any(storage.Location(spark, file).exists() for file in inner_files)
    assert outer_df.count() == 2


def test_daily_table_is_plain_parquet_and_preserves_unchanged_partitions(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path), "day")
    table.replace(
        create_df(spark, SCHEMA, [("mon", 1), ("tue", 2)]), step=1, owner="me"
    )
    monday_files = table.read(["mon"]).inputFiles()
    table.replace(create_df(spark, SCHEMA, [("tue", 5), ("wed", 3)]), step=2)

    reopened = DailyTable(spark, str(tmp_path))
    expected = [("mon", 1), ("tue", 5), ("wed", 3)]
    assert sorted(collect_rows(reopened.read())) == expected
    assert (
        sorted(collect_rows(spark.read.parquet(str(tmp_path)).select("day", "n")))
        == expected
    )
    assert reopened.notes == {"step": 2, "owner": "me"}
    assert reopened.read(["mon"]).inputFiles() == monday_files


def test_interrupted_commit_fails_reads_until_recovered_by_writer(
    spark, tmp_path, monkeypatch
):
    table = DailyTable(spark, str(tmp_path), "day")
    original_move = storage.Location.move_to
    table.replace(create_df(spark, SCHEMA, [("mon", 1), ("tue", 2)]), step=1)

    def interrupt_move(source, target):
        if target.path == str(tmp_path / "filed_day=tue"):
            raise KeyboardInterrupt
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage.Location, "move_to", interrupt_move)
        table.replace(create_df(spark, SCHEMA, [("mon", 3), ("tue", 4)]), step=2)
    with pytest.raises(OSError, match="unfinished"):
        DailyTable(spark, str(tmp_path))
    recovered = DailyTable(spark, str(tmp_path), "day")
    assert sorted(collect_rows(recovered.read())) == [("mon", 3), ("tue", 4)]
    assert recovered.notes == {"step": 2}


def test_conflicting_write_fails_without_modifying_table(spark, tmp_path):
    first_writer, second_writer = (
        DailyTable(spark, str(tmp_path), "day") for _ in range(2)
    )
    first_writer.replace(create_df(spark, SCHEMA, [("mon", 1)]))
    with pytest.raises(OSError):
        second_writer.replace(create_df(spark, SCHEMA, [("mon", 2)]))
    assert collect_rows(DailyTable(spark, str(tmp_path)).read()) == [("mon", 1)]


def test_change_log_returns_latest_row_per_key_after_batch_replay(spark, tmp_path):
    for batch_id, rows in [
        (0, [("mon", 7), ("tue", 9)]),
        (1, [("tue", 5)]),
        (1, [("tue", 5)]),
    ]:
        change_log.append(create_df(spark, SCHEMA, rows), str(tmp_path), batch_id)
    latest_df = change_log.current(spark.read.parquet(str(tmp_path)), ["day"])
    assert sorted(collect_rows(latest_df)) == [("mon", 7), ("tue", 5)]


def test_day_order_sorts_chronologically():
    days = ["-0044-03-15", "0999-12-31", "2025-02-03", "+10000-01-01"]
    assert sorted(reversed(days), key=day_order) == days
