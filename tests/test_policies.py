"""Tests for loading policies from files, mappings and the policy version table."""

from dataclasses import replace
from pathlib import Path

import pytest

from ledgersieve import SHIPPED, load_policy
from ledgersieve.plans.house_rules import structuring
from ledgersieve.sources import policies
from ledgersieve.sources.tables import SCHEMAS
from tests.support import create_df, utc

NO_HIGH_RISK_COUNTRIES_POLICY = replace(SHIPPED, high_risk_countries=())


def test_example_file_matches_default_policy():
    assert (
        load_policy(Path(__file__).parents[1] / "examples" / "policy.yaml") == SHIPPED
    )


def test_policy_precedence_is_argument_then_env_var_then_default(tmp_path, monkeypatch):
    for name, limit in (("given", 1), ("ambient", 2)):
        (tmp_path / name).write_text(f"rules: {{RG-002: {{daily_limit_usd: {limit}}}}}")
    monkeypatch.delenv(policies.POLICY_VARIABLE, raising=False)
    assert load_policy() == SHIPPED
    monkeypatch.setenv(policies.POLICY_VARIABLE, str(tmp_path / "ambient"))
    assert load_policy().daily_limit_usd == 2
    assert load_policy(tmp_path / "given").daily_limit_usd == 1


def test_omitted_settings_use_defaults_except_high_risk_countries():
    assert policies.policy_from_mapping({}) == NO_HIGH_RISK_COUNTRIES_POLICY
    config = {
        "rules": {"RG-003": {"enabled": False}, "RG-004": None, "RG-999": {"size": 3}}
    }
    expected = replace(
        NO_HIGH_RISK_COUNTRIES_POLICY.without("RG-003"),
        rule_parameters={"RG-999": {"size": 3}},
    )
    assert policies.policy_from_mapping(config) == expected


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("RG-005: {high_risk_countries: [NO]}", "quote entries"),
        ("RG-004: {allowed_currencies: USD}", "list of texts"),
        ("RG-002: {daily_limit: 5}", "no parameter"),
    ],
)
def test_rejects_invalid_config_that_would_silently_weaken_a_rule(
    tmp_path, text, complaint
):
    (tmp_path / "policy.yaml").write_text(f"rules: {{{text}}}")
    with pytest.raises(ValueError, match=complaint):
        load_policy(tmp_path / "policy.yaml")


def test_versions_are_ordered_by_start_time_then_id(spark, monkeypatch):
    rows = [
        (9, "production", utc("2025-01-01")),
        (4, "production", utc("2025-02-01")),
        (3, "production", utc("2025-02-01")),
        (7, "staging", utc("2025-03-01")),
    ]
    policies_df = create_df(spark, SCHEMAS["rule_policies"], rows)
    assert [
        version.policy_id for version in policies.load_policy_versions(policies_df)
    ] == [9, 3, 4, 7]
    assert policies.get_latest_version(policies_df).policy_id == 4
    assert policies.get_latest_version(policies_df, "sandbox") is None
    monkeypatch.setattr(policies, "MAX_VERSIONS", 3)
    with pytest.raises(ValueError, match="policy versions"):
        policies.load_policy_versions(policies_df)


def test_custom_rule_parameters_are_applied_and_never_silently_ignored(spark):
    policy = policies.policy_from_mapping({"rules": {"CX-002": {"max_amount": 12_500}}})
    ((_, rule),) = policy.with_configured_rule("CX-002", structuring).added_rules
    assert "$12,500" in rule.message
    with pytest.raises(ValueError, match="has parameters"):
        policy.with_rule(structuring())
