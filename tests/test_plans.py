"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest

from ledgersieve import validate
from ledgersieve.plans import (
    feeds,
    inputs,
    profiles,
    reporting,
    scoring,
    screening,
    tuning,
)
from ledgersieve.sizing import SLICE_ROWS_SETTING

# The JVM does not JIT-compile larger methods, and interpreting them is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_validation_shuffles_once_even_with_skewed_accounts(
    any_session, sample, plan_of
):
    plan = plan_of(validate(inputs.history(any_session, sample)))
    assert count_shuffles(plan) == 1
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_slicing_adds_exactly_two_scans(cramped, sample):
    history_df = inputs.history(cramped, sample)
    rows_read = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    validate(history_df.mapInArrow(count_rows, history_df.schema)).write.save(
        format="noop", mode="append"
    )
    assert rows_read.value == 3 * history_df.count()


def test_skewed_accounts_are_partitioned_by_slice(cramped, sample, plan_of):
    assert re.search(
        r"hashpartitioning\(.*__slice", plan_of(inputs.results(cramped, sample))
    )


@pytest.mark.parametrize(
    "query",
    [screening.validate_chain, screening.rule_schema, feeds.scan_transactions_csv],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [profiles.amount_percentiles_approx, profiles.column_quality_approx]
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert count_shuffles(plan) == 2
    assert "Coalesce" not in plan


def test_rule_scan_prunes_unused_columns(spark, sample, plan_of):
    plan = plan_of(screening.rule_currency(spark, sample), "formatted")
    assert (
        "ReadSchema: struct<ingest_seq:bigint,transaction_id:string,currency:string>"
        in plan
    )


def test_trailing_period_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(reporting.top_rejected_accounts(spark, sample), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        profiles.amount_box_by_type,
        reporting.kyc_priority_accounts,
        scoring.fraud_score_vs_rules,
        screening.validate_as_of_policy,
        tuning.policy_comparison,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(cramped, sample, plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query(cramped, sample)))


@pytest.mark.parametrize(
    "query",
    [
        feeds.scan_transactions_csv,
        feeds.scan_transactions_json,
        scoring.fraud_score,
        screening.rule_schema,
        screening.validate_as_of_policy,
        screening.validate_custom_rule,
        screening.validate_raw_batch,
        screening.validate_status,
        screening.validate_with_totals,
        tuning.policy_comparison,
        tuning.status_summary,
    ],
)
@pytest.mark.parametrize("slice_rows", [2, 250_000])
def test_codegen_methods_stay_under_jit_size_limit(
    spark, sample, plan_of, query, slice_rows
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, slice_rows)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(session, sample), "codegen")
    )
    assert max(map(int, sizes)) < MAX_COMPILED_METHOD_BYTES
