"""Tests for the tables that the publishing jobs write, not just their return values."""

import pyarrow.parquet as pq
import pytest

from ledgersieve import validate
from ledgersieve.jobs import batch, publish
from ledgersieve.plans import inputs
from ledgersieve.plans.inputs_sql import WITH_RESULTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    transactions,
    utc,
)
from tests.test_queries import check_result


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.001"


def test_every_analysis_table_matches_its_query(spark, sample, tmp_path):
    history_df = inputs.history(spark, str(sample))
    run = batch.validate_table(history_df, str(tmp_path / "results"))
    table_names = publish.publish_analysis(
        history_df, run.results, str(tmp_path / "analysis")
    )
    assert len(table_names) == 17
    for name in table_names:
        check_result(
            name,
            spark.read.parquet(str(tmp_path / "analysis" / name)).toArrow(),
            sample,
        )


def test_review_queue_contains_all_review_cases_by_date(spark, sample, tmp_path):
    publish.publish_review_queue(
        validate(inputs.history(spark, str(sample))), str(tmp_path / "q")
    )
    queue_df = spark.read.parquet(str(tmp_path / "q"))
    query = "SELECT ingest_seq, tx_date, reported FROM results WHERE validation_status = 'REVIEW'"
    expected = connect_duckdb(sample).sql(f"{WITH_RESULTS} {query}").fetchall()
    assert_same_rows(
        collect_rows(queue_df.select("ingest_seq", "tx_date", "violations.rule_id")),
        expected,
    )


def test_restatements_include_only_rows_with_changed_status(spark, tmp_path):
    late_arrival = {
        "timestamp": utc("2025-03-04T08:00"),
        "load_date": utc("2025-03-06").date(),
    }
    df = transactions(
        spark, {}, {"amount": 30_000.0}, late_arrival | {"amount": 25_000.0}
    )
    publish.publish_restatements(df, str(tmp_path / "restated"))
    columns = ["ingest_seq", "first_status", "final_status"]
    restatements = pq.read_table(tmp_path / "restated", columns=columns)
    assert collect_rows(restatements) == [(1, "APPROVED", "REJECTED")]
