"""Policies from YAML files and from the table of policy versions.

In both forms a parameter that is left out keeps its shipped value, with one exception: a policy
that does not list high-risk countries has none.
"""

import os
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.policy import SHIPPED, Policy, PolicyVersion

POLICY_VARIABLE = "LEDGERSIEVE_POLICY"

# Every version is inlined into the query plan, so the table must stay configuration-sized.
MAX_VERSIONS = 1_000

# The parameters that a policy file may set under each built-in rule.
_PARAMETERS = {
    "RG-001": (),
    "RG-002": ("daily_limit_usd",),
    "RG-003": ("max_daily_tx", "new_account_max_age_days"),
    "RG-004": ("allowed_currencies",),
    "RG-005": ("high_risk_countries",),
    "RG-006": ("debit_types",),
    "RG-007": ("start_hour_utc", "end_hour_utc", "amount_threshold_usd"),
    "RG-008": ("required_fields", "valid_transaction_types"),
}
STORED_SETTINGS = (
    "disabled_rules",
    *(name for names in _PARAMETERS.values() for name in names),
)

# Defaults for the parameters that a policy omits.
UNSTATED = Policy(high_risk_countries=())


def load_policy(path: str | None = None) -> Policy:
    """Load the policy file at ``path`` or ``LEDGERSIEVE_POLICY``, or else the built-in policy."""
    path = path or os.environ.get(POLICY_VARIABLE)
    if not path:
        return SHIPPED
    try:
        import yaml
    except ImportError as error:
        raise ImportError("reading a policy file needs the PyYAML package") from error
    return policy_from_mapping(
        yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    )


def policy_from_mapping(config: Mapping[str, Any]) -> Policy:
    """Build a policy from ``{"rules": {rule id: {"enabled": ..., parameter: ...}}}``."""
    disabled_rules = []
    parameters = {}
    custom_rule_parameters = {}
    for rule_id, section in (config.get("rules") or {}).items():
        for name, value in (section or {}).items():
            if name == "enabled":
                if not value:
                    disabled_rules.append(rule_id)
            elif name in _PARAMETERS.get(rule_id, ()):
                parameters[name] = value
            elif rule_id in _PARAMETERS:
                raise ValueError(f"{rule_id} has no parameter {name!r}")
            else:
                custom_rule_parameters.setdefault(rule_id, {})[name] = value
    policy = _build_policy({**parameters, "disabled_rules": disabled_rules})
    return replace(policy, rule_parameters=custom_rule_parameters)


def load_policy_versions(
    policies: DataFrame, environment: str | None = None
) -> list[PolicyVersion]:
    """Load policy versions ordered by effective time, optionally filtered by environment."""
    versions = _collect_versions(
        policies, environment, MAX_VERSIONS + 1, oldest_first=True
    )
    if len(versions) > MAX_VERSIONS:
        raise ValueError(
            f"more than {MAX_VERSIONS} policy versions; filter the table first"
        )
    return versions


def get_latest_version(
    policies: DataFrame, environment: str = "production"
) -> PolicyVersion | None:
    """Return the environment's version with the latest effective time, or None if it has none."""
    return next(
        iter(_collect_versions(policies, environment, 1, oldest_first=False)), None
    )


def version_to_json(version: PolicyVersion) -> dict[str, Any]:
    """Serialize a version's id, effective time and parameters to a JSON-compatible dict.

    Custom rules are code, so they are omitted.
    """
    parameters = {name: getattr(version.policy, name) for name in STORED_SETTINGS}
    return {
        "id": version.policy_id,
        "from": version.effective_from,
        "parameters": parameters,
    }


def version_from_json(data: Mapping[str, Any]) -> PolicyVersion:
    """Deserialize a policy version produced by ``version_to_json``."""
    return PolicyVersion(data["id"], data["from"], _build_policy(data["parameters"]))


def _collect_versions(
    policies: DataFrame, environment: str | None, limit: int, oldest_first: bool
) -> list[PolicyVersion]:
    if environment is not None:
        policies = policies.where(F.col("environment") == environment)
    rows = (
        policies.selectExpr(
            "policy_id",
            "unix_micros(effective_from) AS effective_from",
            f"struct({', '.join(STORED_SETTINGS)}) AS parameters",
        )
        .orderBy("effective_from", "policy_id", ascending=oldest_first)
        .take(limit)
    )
    return [
        PolicyVersion(
            row.policy_id, row.effective_from, _build_policy(row.parameters.asDict())
        )
        for row in rows
    ]


def _build_policy(parameters: Mapping[str, Any]) -> Policy:
    overrides = {
        name: _coerce_parameter(name, value)
        for name, value in parameters.items()
        if value is not None
    }
    return replace(UNSTATED, **overrides)


def _coerce_parameter(name: str, value: Any) -> int | float | tuple[str, ...]:
    expected_type = type(getattr(SHIPPED, name))
    if expected_type is not tuple:
        return expected_type(value)
    # YAML parses an unquoted NO (Norway) as false, which would silently drop the country.
    if isinstance(value, str) or not all(
        isinstance(entry, str | None) for entry in value
    ):
        raise ValueError(
            f"{name} must be a list of texts; quote entries such as NO: {value!r}"
        )
    return tuple(entry for entry in value if entry is not None)
