"""Tests for every named query against an independent reference, on three datasets.

The sample dataset exercises the plans for small inputs. The edge-case dataset runs with very low
size thresholds to trigger the plans for large, skewed inputs. The third dataset is empty.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgersieve.plans.catalog import QUERIES
from tests import awkward, estimates
from tests.by_hand import ExpectedResults
from tests.support import (
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    collect_rows,
)

ORDERED_QUERIES = {
    "hourly_volume",
    "rejection_rate_long",
    "rejection_rate_pivot",
    "review_burst_alert",
    "rule_fraud_lift",
    "top_rejected_accounts",
    "top_risky_accounts",
    "top_rule_by_country",
    "weekday_volume",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, cramped, data_root, tmp_path_factory):
    """Run the selected queries concurrently for speed; yield the dataset name, path and futures."""
    dataset = request.param
    if dataset == "sample":
        session, data_dir = spark, data_root / "sf0.01"
    elif dataset == "awkward":
        session, data_dir = cramped, awkward.write_edge_case_tables(
            tmp_path_factory.mktemp(dataset)
        )
    else:
        session, data_dir = spark, awkward.write_empty_tables(
            tmp_path_factory.mktemp(dataset)
        )

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(session, str(data_dir)).toArrow(), QUERIES[name]
            )
            for name in (case["name"] for case in cases if case["tables"] == dataset)
        }
        yield dataset, data_dir, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(tables, name):
    dataset, data_dir, futures = tables
    result = futures[name].result()
    assert result.num_rows or dataset == "empty"
    check_result(name, result, data_dir)


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def check_result(name: str, result, data_dir) -> None:
    connection = connect_duckdb(data_dir)
    if reference_sql := get_reference_sql(name):
        expected = connection.sql(reference_sql).to_arrow_table()
        assert_same_table(result, expected, ordered=name in ORDERED_QUERIES)
    elif hasattr(ExpectedResults, name):
        assert_same_rows(
            collect_rows(result), getattr(ExpectedResults(connection), name)()
        )
    else:
        getattr(estimates, name)(result, connection)
