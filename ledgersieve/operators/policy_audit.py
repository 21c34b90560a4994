"""Audit trail of rule configuration changes between policy versions."""

from pyspark.sql import DataFrame

from ledgersieve.functions.sql import array_of, extend, literal, named
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.sources.policies import STORED_SETTINGS, UNSTATED

_CASE_SENSITIVE_SETTINGS = ("disabled_rules", "required_fields")
_VERSION_WINDOW = "OVER (PARTITION BY environment ORDER BY effective_from, policy_id)"


def diff_policy_versions(policies: DataFrame, baseline: Policy = SHIPPED) -> DataFrame:
    """Return one row per version and setting whose effective value differs from the prior version.

    Each environment's first version is compared with ``baseline``. Numeric changes are reported as
    ``old_number`` and ``new_number``. Lists are compared as sets, giving ``added`` and ``removed``.
    A version is ``superseded`` if the next has the same ``effective_from``, so it never took effect.
    """
    effective_exprs = {
        name: _normalize_setting_sql(
            name, f"coalesce({name}, {_setting_literal(UNSTATED, name)})"
        )
        for name in STORED_SETTINGS
    }
    baseline_exprs = {
        name: _normalize_setting_sql(name, _setting_literal(baseline, name))
        for name in STORED_SETTINGS
    }
    versions = extend(
        extend(policies, **effective_exprs),
        **{
            f"old_{name}": f"coalesce(lag({name}) {_VERSION_WINDOW}, {baseline_exprs[name]})"
            for name in baseline_exprs
        },
        previous_policy_id=f"lag(policy_id) {_VERSION_WINDOW}",
        superseded=f"lead(effective_from) {_VERSION_WINDOW} <=> effective_from",
    )
    changes_expr = (
        f"inline(array({', '.join(map(_change_struct_sql, STORED_SETTINGS))}))"
    )
    return (
        versions.selectExpr("*", changes_expr)
        .where("differs")
        .select(
            *(
                "policy_id",
                "setting",
                "environment",
                "effective_from",
                "previous_policy_id",
            ),
            *named(old_number="double(old)", new_number="double(new)"),
            *("added", "removed", "superseded"),
        )
    )


def _is_list_setting(name: str) -> bool:
    return isinstance(getattr(SHIPPED, name), tuple)


def _setting_literal(policy: Policy, name: str) -> str:
    value = getattr(policy, name)
    return (
        f"CAST({array_of(value)} AS array<string>)"
        if _is_list_setting(name)
        else literal(value)
    )


def _normalize_setting_sql(name: str, value: str) -> str:
    if not _is_list_setting(name):
        return value
    entries = (
        value
        if name in _CASE_SENSITIVE_SETTINGS
        else f"transform({value}, entry -> upper(entry))"
    )
    return f"sort_array(array_distinct(array_compact({entries})))"


def _change_struct_sql(name: str) -> str:
    old_col = f"old_{name}"
    field_exprs = dict.fromkeys(("old", "new", "added", "removed"), "NULL")
    if _is_list_setting(name):
        field_exprs["added"] = f"array_except({name}, {old_col})"
        field_exprs["removed"] = f"array_except({old_col}, {name})"
    else:
        field_exprs |= {"old": old_col, "new": name}
    fields = ", ".join(f"{expr} AS {alias}" for alias, expr in field_exprs.items())
    return (
        f"struct({literal(name)} AS setting, {old_col} != {name} AS differs, {fields})"
    )
