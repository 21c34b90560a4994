"""End-to-end CLI tests, from input files to output files."""

import csv
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgersieve import cli
from ledgersieve.jobs import upkeep
from ledgersieve.plans.catalog import QUERIES
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.streaming import daily_limit, drop_folder
from tests.support import VALID_TRANSACTION, collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    with (input_dir / "day.csv").open("w", newline="") as csv_file:
        writer = csv.DictWriter(csv_file, [*VALID_TRANSACTION, "branch"])
        writer.writeheader()
        writer.writerows(
            [
                VALID_TRANSACTION | {"branch": "north"},
                VALID_TRANSACTION,
                VALID_TRANSACTION | {"currency": "XXX"},
            ]
        )
    return input_dir


def test_validate_then_report_and_analyze(run, delivery, tmp_path, caplog, capsys):
    policy_path = tmp_path / "policy.yaml"
    results_dir = tmp_path / "results"
    policy_path.write_text("rules: {RG-002: {daily_limit_usd: 300}}")
    run("validate", delivery, results_dir, "--policy", policy_path)
    (part_file,) = results_dir.glob("*.csv")
    reader = csv.DictReader(part_file.read_text().splitlines())
    rows = [(row["branch"], row["violated_rules"]) for row in reader]
    assert rows == [("north", ""), ("", "RG-002"), ("", "RG-002|RG-004")]
    assert "3 transactions" in caplog.text and "REJECTED 2" in caplog.text

    run("report", part_file, tmp_path / "reports")
    top_accounts = pq.read_table(tmp_path / "reports" / "top_rejected_accounts")
    assert collect_rows(top_accounts) == [("a-1", 2, 480.0, 240.0)]

    run("analyze", results_dir, tmp_path / "analysis")
    assert len(list((tmp_path / "analysis").iterdir())) == 17
    assert "mean_amount" in capsys.readouterr().out


def test_validate_with_custom_rules(run, tmp_path):
    (tmp_path / "in.csv").write_text("amount,balance_before\n5,0\n")
    rule_args = ("--rules", "ledgersieve.plans.house_rules:with_python_rules")
    run("validate", tmp_path / "in.csv", tmp_path / "out", "--single-line", *rule_args)
    (part_file,) = (tmp_path / "out").glob("*.csv")
    (row,) = csv.DictReader(part_file.read_text().splitlines())
    assert row["violated_rules"] == "CX-003|RG-004"


def test_validate_rejects_output_inside_input_dir(run, delivery):
    with pytest.raises(ValueError, match="within the input"):
        run("validate", delivery, delivery / "results")


def test_named_query_writes_output(run, data_root, tmp_path):
    run("query", data_root / "sf0.001", tmp_path / "out", "--name", "weekday_volume")
    assert pq.read_table(tmp_path / "out").num_rows == 7


def test_every_named_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []


def test_answer_uses_caller_supplied_day_total(run, tmp_path):
    request_path = tmp_path / "request.json"
    request_path.write_text(json.dumps(VALID_TRANSACTION, default=str, indent=2))
    run("answer", request_path, tmp_path / "out", "--day-total", 61_000)
    (part_file,) = (tmp_path / "out").glob("*.json")
    (violation,) = json.loads(part_file.read_text())["violations"]
    assert violation["message"] == "Daily limit exceeded: $61,000 of $50,000 allowed"


def test_deliver_backfill_and_upsert_from_parquet(run, spark, data_root, tmp_path):
    history_path = data_root / "sf0.001" / "bank_transactions.parquet"
    run("deliver", history_path, tmp_path / "stored")
    run(
        "backfill", data_root / "sf0.001" / "rule_policies.parquet", tmp_path / "stored"
    )
    stored_df = DailyTable(spark, str(tmp_path / "stored")).read()
    assert 0 < stored_df.where("policy_id IS NOT NULL").count() < stored_df.count()

    run("validate", history_path, tmp_path / "results", "--format", "parquet")
    run("upsert", tmp_path / "results", tmp_path / "current")
    assert (
        0
        < upkeep.read_latest(spark, str(tmp_path / "current")).count()
        < stored_df.count()
    )


def test_train_and_score(run, data_root, tmp_path):
    history_path = data_root / "sf0.001" / "bank_transactions.parquet"
    run("train", history_path, tmp_path / "model")
    run("score", history_path, tmp_path / "scored", "--model", tmp_path / "model")
    scores = pq.read_table(tmp_path / "scored")["score"]
    assert (len(scores), scores.null_count) == (
        pq.read_metadata(history_path).num_rows,
        0,
    )


def test_streams_stop_after_processing_available_input(
    run, spark, delivery, data_root, tmp_path
):
    run("watch", delivery, tmp_path / "watched")
    (delivery / "old.csv").write_text("amount\n")
    os.utime(delivery / "old.csv", (1e9, 1e9))
    run("watch", delivery, tmp_path / "watched")
    file_log_df = drop_folder.read_file_log(spark, str(tmp_path / "watched"))
    assert sorted(collect_rows(file_log_df)) == [
        ("day.csv", 3, 2, 0, 1, 0),
        ("old.csv", 0, 0, 0, 0, 0),
    ]

    history = pq.read_table(data_root / "sf0.001" / "bank_transactions.parquet")
    pq.write_to_dataset(history, tmp_path / "inbox")
    run("stream", tmp_path / "inbox", tmp_path / "live", "--job", "daily-limit")
    assert (
        daily_limit.read_validation_results(spark, str(tmp_path / "live")).count()
        == history.num_rows
    )
