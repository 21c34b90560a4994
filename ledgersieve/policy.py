"""Validation policies: parameters for the built-in rules, plus any custom rules."""

import dataclasses
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Any, Self

from pyspark.sql import Column


class Severity(StrEnum):
    """The severity of a violation. A critical violation short-circuits the rule chain."""

    CRITICAL = "CRITICA"
    HIGH = "ALTA"
    MEDIUM = "MEDIA"
    LOW = "BAJA"


class Action(StrEnum):
    """The effect of a violation on the transaction's validation status."""

    REJECT = "REJECT"
    REVIEW = "REVIEW"


@dataclass(frozen=True, eq=False)
class Rule:
    """A single validation rule in the rule chain.

    ``condition`` is a boolean column or SQL expression, as for ``DataFrame.where``; null means that
    the row passes. ``message`` and ``field`` are columns or literal strings. All three may
    reference the input columns, the columns named by ``ledgersieve.typed`` and
    ``ledgersieve.DAY_TOTAL``, and those in ``computed``, which are evaluated once beforehand. They
    should not throw on invalid values, so prefer Spark's ``try_`` functions; use
    ``ledgersieve.python_rule`` for code that may raise.

    ``failed`` flags violations caused by an error in the rule itself. These always reject the row.

    Set ``needs_day_total=False`` if the rule does not use the daily total. It is then evaluated
    before the shuffle, so its input columns do not have to be shuffled.
    """

    rule_id: str
    severity: Severity
    action: Action
    condition: Column | str
    message: Column | str
    field: Column | str | None = None
    needs_day_total: bool = True
    failed: Column | None = None
    computed: dict[str, Column] = dataclasses.field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.rule_id or "|" in self.rule_id:
            raise ValueError(
                f"a rule id must be non-empty and free of '|': {self.rule_id!r}"
            )
        if self.computed and not self.needs_day_total:
            raise ValueError("computed columns are only there once the day total is")
        object.__setattr__(self, "severity", Severity(self.severity))
        object.__setattr__(self, "action", Action(self.action))


@dataclass(frozen=True)
class Policy:
    """Thresholds, lists and toggles for the rule chain. The defaults are the shipped values."""

    daily_limit_usd: float = 50_000.0
    max_daily_tx: int = 20
    new_account_max_age_days: int = 30
    allowed_currencies: tuple[str, ...] = ("USD", "DOP", "EUR", "CAD", "GBP")
    high_risk_countries: tuple[str, ...] = (
        "IR",
        "KP",
        "SY",
        "CU",
        "VE",
        "MM",
        "AF",
        "YE",
    )
    debit_types: tuple[str, ...] = ("WITHDRAWAL", "TRANSFER")
    start_hour_utc: int = 2
    end_hour_utc: int = 5
    amount_threshold_usd: float = 5_000.0
    required_fields: tuple[str, ...] = (
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "transaction_type",
        "timestamp",
        "account_age_days",
        "daily_tx_count",
        "balance_before",
    )
    valid_transaction_types: tuple[str, ...] = (
        "TRANSFER",
        "PAYMENT",
        "WITHDRAWAL",
        "DEPOSIT",
    )
    disabled_rules: tuple[str, ...] = ()
    added_rules: tuple[tuple[int | None, Rule], ...] = ()
    # Custom rule parameters from a policy file, keyed by rule ID.
    rule_parameters: Mapping[str, Mapping[str, Any]] = dataclasses.field(
        default_factory=dict, hash=False
    )

    def with_rule(self, rule: Rule, position: int | None = None) -> Self:
        """Return a copy with ``rule`` inserted at the 1-based ``position`` (default: last)."""
        if position is not None and position < 1:
            raise ValueError(f"positions count from 1, got {position}")
        if rule.rule_id in self.rule_parameters:
            raise ValueError(
                f"{rule.rule_id} has parameters; add it by with_configured_rule"
            )
        return replace(self, added_rules=(*self.added_rules, (position, rule)))

    def with_configured_rule(
        self,
        rule_id: str,
        rule_factory: Callable[..., Rule],
        position: int | None = None,
    ) -> Self:
        """Return a copy that includes the rule built by ``rule_factory``.

        The factory receives this policy's parameters for ``rule_id`` as keyword arguments.
        """
        remaining_params = dict(self.rule_parameters)
        rule = rule_factory(**remaining_params.pop(rule_id, {}))
        return replace(self, rule_parameters=remaining_params).with_rule(rule, position)

    def without(self, *rule_ids: str) -> Self:
        """Return a copy with the given rules disabled."""
        return replace(self, disabled_rules=(*self.disabled_rules, *rule_ids))


SHIPPED = Policy()


@dataclass(frozen=True)
class PolicyVersion:
    """A stored policy and the time it takes effect, in microseconds since the Unix epoch."""

    policy_id: int
    effective_from: int
    policy: Policy

    @property
    def precedence(self) -> tuple[int, int]:
        """Sort key for versions. Among those that have taken effect, the highest applies."""
        return self.effective_from, self.policy_id
