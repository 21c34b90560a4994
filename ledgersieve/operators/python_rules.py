"""Rules implemented as Python functions, with exceptions caught so they do not fail the job.

Each rule is called with one full record at a time. Records are transferred in Arrow batches, and
values are converted to Python objects lazily on access. This is still much slower than a ``Rule``
built from column expressions, which is preferred whenever the check can be expressed in SQL.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgersieve.operators.normalize import typed
from ledgersieve.operators.totals import DAY_TOTAL
from ledgersieve.policy import Action, Rule, Severity
from ledgersieve.session import distribute_package

# Message used when a rule raises an exception. Downstream systems match on this text.
_ERROR_MESSAGE = "Internal error evaluating rule: %s"

_OUTCOME_TYPE = pa.struct(
    {"message": pa.string(), "field": pa.string(), "failed": pa.bool_()}
)


class Finding(NamedTuple):
    """A rule violation message and the field it applies to, if any."""

    message: str
    field: str | None = None


class Record(Mapping[str, Any]):
    """A single transaction, as a mapping from input column names to raw values."""

    def __init__(self, columns: Mapping[str, pa.Array], row: int):
        self._columns, self._row = columns, row

    def __getitem__(self, name: str) -> Any:
        return self._columns[name][self._row].as_py()

    def __iter__(self) -> Iterator[str]:
        return (name for name in self._columns if not name.startswith("__"))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def typed(self, field: str) -> Any:
        """Return the trimmed, typed value used by built-in rules, or None if missing or invalid."""
        return self[typed(field)]


type Check = Callable[[Record, float | None], Finding | None]


def python_rule(rule_id: str, severity: Severity, action: Action, check: Check) -> Rule:
    """Build a rule from ``check``, which maps a record and its daily total to a finding or None.

    If ``check`` raises, only that record gets a violation of this rule, with the error message.
    The violation always rejects and keeps the rule's severity, so a critical one short-circuits
    the rule chain.
    """

    def evaluate_batch(batch: pa.Array) -> pa.Array:
        columns = dict(
            zip(batch.type.names, map(_to_utc, batch.flatten()), strict=True)
        )
        records = (Record(columns, row) for row in range(len(batch)))
        return pa.array(
            [_evaluate_check(check, record) for record in records], _OUTCOME_TYPE
        )

    distribute_package(SparkSession.active())
    udf_result = F.arrow_udf(
        evaluate_batch, "message string, field string, failed boolean"
    )(F.struct("*"))
    outcome = F.col(outcome_name := f"__outcome_{uuid4().hex}")
    return Rule(
        rule_id,
        severity,
        action,
        condition=outcome["message"].isNotNull(),
        message=outcome["message"],
        field=outcome["field"],
        failed=outcome["failed"],
        computed={outcome_name: udf_result},
    )


def _evaluate_check(
    check: Check, record: Record
) -> tuple[bytes | None, bytes | None, bool]:
    try:
        if (finding := check(record, record[DAY_TOTAL])) is None:
            return None, None, False
        return (
            _encode_utf8(finding.message),
            None if finding.field is None else _encode_utf8(finding.field),
            False,
        )
    except Exception as error:
        return _encode_utf8(_ERROR_MESSAGE % error), None, True


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="replace")


def _to_utc(column: pa.Array) -> pa.Array:
    """Convert timezone-aware timestamps to UTC so rules do not depend on the session time zone."""
    has_timezone = pa.types.is_timestamp(column.type) and column.type.tz
    return (
        column.cast(pa.timestamp(column.type.unit, "UTC")) if has_timezone else column
    )
