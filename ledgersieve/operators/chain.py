"""Rule chain evaluation using one bitmask per row.

Bit *i* of a row's *hits* mask is set when the row matches the *i*-th rule. The chain short-circuits
at the lowest critical bit, and the status, reported rules and number of rules evaluated are derived
from the bits up to that point. Rules that need no daily total are evaluated before the shuffle, so
a report shuffles eight bytes instead of all the columns they read. A rule whose evaluation can fail
has an error bit after its own, which is set instead on failure.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend, literal
from ledgersieve.operators.normalize import with_typed_values
from ledgersieve.operators.rules import build_rules
from ledgersieve.operators.totals import DAY_TOTAL
from ledgersieve.policy import Action, Policy, Rule, Severity
from ledgersieve.schema import VIOLATIONS_TYPE

# Bitmask columns: ROW_HITS covers the rules that need no daily total, and HITS covers all rules.
ROW_HITS = "__row_hits"
HITS = "__hits"

MAX_RULES = 63


class RuleChain:
    """A policy's rules, bound to the schema of a transactions DataFrame."""

    def __init__(self, policy: Policy, transactions: DataFrame):
        self.transactions = transactions
        self.rules = build_rules(policy, dict(transactions.dtypes))
        self.bits, self._failures, num_bits = {}, 0, 0
        for rule in self.rules:
            error_bit = 0 if rule.failed is None else 2 << num_bits
            self.bits[rule.rule_id] = 1 << num_bits | error_bit
            self._failures |= error_bit
            num_bits = self.bits[rule.rule_id].bit_length()
        if num_bits > MAX_RULES:
            raise ValueError(
                f"a chain holds at most {MAX_RULES} rules; fallible ones count twice"
            )
        enabled_mask = self.mask(lambda rule: rule.rule_id not in policy.disabled_rules)
        self.enabled = enabled_mask & ~self._failures
        self.critical = self.mask(lambda rule: rule.severity is Severity.CRITICAL)
        self.rejecting = (
            self.mask(lambda rule: rule.action is Action.REJECT) | self._failures
        )

    @property
    def computed(self) -> dict[str, Column]:
        """Derived columns required by the enabled rules, computed after the daily total."""
        return {
            name: column
            for rule in self._in_use
            for name, column in rule.computed.items()
        }

    @property
    def _in_use(self) -> list[Rule]:
        return [rule for rule in self.rules if self.bits[rule.rule_id] & self.enabled]

    def mask(self, predicate: Callable[[Rule], bool]) -> int:
        """Return the bitmask of the rules that satisfy ``predicate``."""
        return sum(self.bits[rule.rule_id] for rule in self.rules if predicate(rule))

    def screened(self, enriched: DataFrame | None = None) -> DataFrame:
        """Add typed columns and ``ROW_HITS`` to the transactions, or to ``enriched`` if given."""
        rows = with_typed_values(self.transactions if enriched is None else enriched)
        return rows.withColumn(ROW_HITS, self.hits(needs_day_total=False))

    def judged(self, rows: DataFrame, day_total: str | None = None) -> DataFrame:
        """Add ``HITS`` to the output of ``screened``.

        The daily limit is checked against ``day_total`` if given, otherwise against ``DAY_TOTAL``.
        """
        if day_total is not None:
            rows = extend(rows, **{DAY_TOTAL: day_total})
        hits = self.hits(needs_day_total=True, start=ROW_HITS)
        return rows.withColumns(self.computed).withColumn(HITS, hits)

    def hits(self, *, needs_day_total: bool, start: str = "0L") -> Column:
        """Return ``start`` plus the hits of enabled rules with the given ``needs_day_total``."""
        sql_terms, column_terms = [start], []
        for rule in self._in_use:
            if rule.needs_day_total != needs_day_total:
                continue
            bit = self.bits[rule.rule_id] & self.enabled
            is_sql = isinstance(rule.condition, str)
            if is_sql and rule.failed is None:
                sql_terms.append(f"IF({rule.condition}, {literal(bit)}, 0L)")
                continue
            condition = F.expr(rule.condition) if is_sql else rule.condition
            hit = (
                bit
                if rule.failed is None
                else F.when(rule.failed, 2 * bit).otherwise(bit)
            )
            column_terms.append(F.when(condition, hit).otherwise(0))
        return sum(column_terms, F.expr(" + ".join(sql_terms)))

    def reached(self, hits: str = HITS) -> str:
        """Return SQL for the mask through the first critical hit, or all bits if there is none."""
        critical_hits = f"({hits} & {literal(self.critical)})"
        return f"({critical_hits} ^ ({critical_hits} - 1))"

    def reported(self, hits: str = HITS) -> str:
        """Return SQL for the hits up to and including the first critical hit."""
        return f"({hits} & {self.reached(hits)})"

    def has(self, rule_id: str, hits: str = HITS) -> str:
        """Return a SQL predicate that checks whether the rule's bit is set."""
        return f"(({hits} & {literal(self.bits[rule_id])}) != 0)"

    def status(self, hits: str = HITS) -> str:
        """Return SQL for the validation status.

        REJECTED if a reported hit is a rejection, REVIEW for any other hit, otherwise APPROVED.
        """
        return f"""CASE
            WHEN {hits} = 0 THEN 'APPROVED'
            WHEN ({self.reported(hits)} & {literal(self.rejecting)}) != 0 THEN 'REJECTED'
            ELSE 'REVIEW'
        END"""

    def verdict(self, enabled_mask: str | None = None) -> dict[str, str]:
        """Return SQL for the four verdict columns. ``enabled_mask`` sets enabled rules per row."""
        reported = self.reported()
        rule_ids = [
            f"IF({self.has(name, reported)}, {literal(name)}, NULL)"
            for name in self.bits
        ]
        return {
            "validation_status": self.status(),
            "violated_rules": f"IF({HITS} = 0, '', concat_ws('|', {', '.join(rule_ids)}))",
            "violation_count": f"bit_count({reported})",
            "rules_evaluated": f"bit_count({self.reached()} & {enabled_mask or literal(self.enabled)})",
        }

    def violations(self) -> Column:
        """Return the reported violations in chain order, building messages only for those."""
        entries = [
            F.when(
                F.expr(self.has(rule.rule_id, self.reported())),
                build_violation_struct(rule),
            )
            for rule in self._in_use
        ]
        empty_array = F.expr(f"CAST(array() AS {VIOLATIONS_TYPE})")
        violation_array = F.array_compact(F.array(*entries)) if entries else empty_array
        return F.when(F.expr(f"{HITS} = 0"), empty_array).otherwise(violation_array)


def build_violation_struct(rule: Rule) -> Column:
    """Build the struct column that describes a row's violation of ``rule``."""
    fields = {
        "rule_id": rule.rule_id,
        "severity": rule.severity.value,
        "message": rule.message,
        "field": F.expr("string(NULL)") if rule.field is None else rule.field,
    }
    return F.named_struct(*(F.lit(item) for pair in fields.items() for item in pair))
