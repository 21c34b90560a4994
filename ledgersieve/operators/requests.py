"""Build responses to online validation requests and select malformed input for quarantine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ledgersieve.functions.parsing import is_blank
from ledgersieve.functions.sql import extend, named
from ledgersieve.operators.validation import validate_alone
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import FIELDS
from ledgersieve.sources.json_requests import decode_bodies

_CLIENT_TOTAL_COLUMN = "daily_accumulated_usd"


def decode_requests(requests: DataFrame, policy: Policy) -> DataFrame:
    """Parse the fields the policy needs from each ``body`` and add an ``undecodable`` flag."""
    existing_names = {name.lower() for name in (*FIELDS, *requests.columns)}
    extra_fields = sorted(
        {name for name in policy.required_fields if name.lower() not in existing_names}
    )
    return extend(
        decode_bodies(requests, [*FIELDS, *extra_fields]), undecodable="NOT decodable"
    )


def validate_requests(
    requests: DataFrame, policy: Policy = SHIPPED, *, reasons: bool = True
) -> DataFrame:
    """Decode and validate each ``body`` independently; undecodable requests get the status ERROR.

    The daily limit is checked against the ``daily_accumulated_usd`` column, if present.
    """
    decoded = decode_requests(requests, policy)
    client_total_col = (
        _CLIENT_TOTAL_COLUMN if _CLIENT_TOTAL_COLUMN in requests.columns else None
    )
    validated = validate_alone(
        decoded,
        policy,
        supplied_total=client_total_col,
        unreadable="undecodable",
        reasons=reasons,
    )
    return validated.drop("undecodable").withColumnRenamed(
        "validation_status", "status"
    )


def build_responses(
    requests: DataFrame,
    policy: Policy = SHIPPED,
    *,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Build a response per request, passing through the ``keep`` columns. Supports streaming."""
    validated = validate_requests(requests, policy)
    return validated.select(
        *keep, "transaction_id", "status", "violations", "rules_evaluated"
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return malformed CSV records (status ERROR) in the quarantine table schema."""
    return records.where("malformed").select(
        *_quarantine_columns(
            "'csv'", "file_id", "record_no", "'too_many_cells'", "record_text"
        ),
        "file_path",
    )


def get_undecodable_requests(decoded: DataFrame) -> DataFrame:
    """Return undecodable requests (status ERROR) in the quarantine table schema."""
    reason = f"IF({is_blank('body')}, 'empty_body', 'not_an_object')"
    return decoded.where("NOT decodable").select(
        *_quarantine_columns("'json'", "request_id", "1L", reason, "body"),
        *named(file_path="string(NULL)"),
    )


def _quarantine_columns(
    source: str, source_id: str, record_no: str, reason: str, original_text: str
) -> list[Column]:
    return named(
        source=source,
        source_id=source_id,
        record_no=record_no,
        reason=reason,
        validation_status="'ERROR'",
        rules_evaluated="0",
        original_text=original_text,
    )
