"""Reference results for CSV files and JSON bodies, parsed with Python's standard library."""

import csv
import io
import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import duckdb

from ledgersieve.plans import feeds_sql, reporting_sql, screening_sql
from ledgersieve.plans.inputs_sql import nan_to_null
from ledgersieve.schema import FIELD_TYPES, FIELDS, STATUSES, VERDICT_COLUMNS
from ledgersieve.sources.tables import SCHEMAS
from tests.support import arrow_table, collect_rows

CSV_COLUMNS = (*FIELDS, "memo")
RULE_IDS = [f"RG-00{i}" for i in range(1, 9)]
REPORTS = (
    "top_rejected_accounts",
    "rejection_rate_long",
    "top_rule_by_country",
    "review_burst_alert",
)
ERROR = dict(zip(VERDICT_COLUMNS, ("ERROR", "", 0, 0)), violations=[])

csv.field_size_limit(1 << 30)


def parse_csv_records(content: str, columns=CSV_COLUMNS) -> list[dict]:
    lines = io.StringIO(content.removeprefix("\N{BOM}"), newline="")
    header, *records = [cells for cells in csv.reader(lines) if cells] or [[]]
    rows = []
    for record_no, cells in enumerate(records, start=1):
        malformed = len(cells) > len(header)
        cells_by_name = {} if malformed else dict(zip(header, cells))
        values = {name: cells_by_name.get(name) or None for name in columns}
        extra_columns = sorted(
            name for name in cells_by_name if cells_by_name[name] and name not in FIELDS
        )
        extras = [
            {"name": name, "value": cells_by_name[name]} for name in extra_columns
        ]
        rows.append(
            {"record_no": record_no, **values, "malformed": malformed, "extras": extras}
        )
    return rows


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _to_compact_json(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(k)}:{_to_compact_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_json_fields(body: str | None) -> dict | None:
    """Return each field as text, or None if the body is not a single JSON object."""
    try:
        parsed = json.loads(body, parse_int=_RawJsonNumber, parse_float=_RawJsonNumber)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict):
        return None
    values = {field: parsed.get(field) for field in FIELDS}
    return {
        f: v if isinstance(v, str | None) else _to_compact_json(v)
        for f, v in values.items()
    }


class ExpectedResults:
    """Expected rows for the queries that read CSV or JSON, with a method named after each query."""

    def __init__(self, connection: duckdb.DuckDBPyConnection):
        self.tables = connection
        self.files = _to_dicts(connection.sql("FROM csv_files ORDER BY file_id"))
        self.records = [
            file | record
            for file in self.files
            for record in parse_csv_records(file["content"])
        ]
        self.requests = _to_dicts(
            connection.sql("SELECT DISTINCT * FROM validation_requests")
        )
        for request in self.requests:
            fields = parse_json_fields(request["body"])
            request |= (fields or dict.fromkeys(FIELDS)) | {"malformed": fields is None}

    def scan_transactions_csv(self):
        return _select_columns(
            self.records, "file_id", "record_no", *CSV_COLUMNS, "malformed"
        )

    def validate_csv_files(self):
        return _select_columns(
            _validate_rows(self.records),
            "file_id",
            "record_no",
            *CSV_COLUMNS,
            *VERDICT_COLUMNS,
        )

    def contain_rule_errors(self):
        statement = (
            f"{screening_sql.feed_with_reasons('day_total')} SELECT * FROM results"
        )
        rows = []
        for record, sql_result in zip(
            _validate_rows(self.records),
            _query_raw_transactions(self.records, statement),
            strict=True,
        ):
            verdict = (
                ("ERROR", [], 0)
                if record["malformed"]
                else _apply_python_rules(record, sql_result)
            )
            rows.append((record["file_id"], record["record_no"], *verdict))
        return rows

    def run_end_to_end(self):
        results = _validate_rows(self.records)
        status_counts = Counter(row["validation_status"] for row in results)
        rule_counts = Counter(
            violation["rule_id"] for row in results for violation in row["violations"]
        )
        return [
            ("total", "records", len(results)),
            *(("status", status, status_counts[status]) for status in STATUSES),
            *(("rule", rule_id, rule_counts[rule_id]) for rule_id in RULE_IDS),
            *(
                ("report", name, n)
                for name, n in _count_report_rows(self.records).items()
            ),
        ]

    def stream_csv_folder(self):
        file_log = {}
        for file in self.files:
            results = _validate_rows(parse_csv_records(file["content"]))
            status_counts = Counter(row["validation_status"] for row in results)
            counts = [
                status_counts[status]
                for status in ("APPROVED", "REVIEW", "REJECTED", "ERROR")
            ]
            file_log.setdefault(
                file["file_name"], (file["file_name"], sum(counts), *counts)
            )
        return list(file_log.values())

    def stream_folder_results(self):
        first_file_ids = {
            file["file_name"]: file["file_id"] for file in reversed(self.files)
        }
        results = _validate_rows(
            [row for row in self.records if row["file_id"] in first_file_ids.values()]
        )
        result_columns = ("validation_status", "violated_rules", "violations")
        return _select_columns(
            results, "file_id", "record_no", "transaction_id", *result_columns, "extras"
        )

    def incremental_reports(self):
        rows = []
        weekly_cutoffs_sql = (
            "SELECT max(load_date) FROM bank_transactions GROUP BY yearweek(load_date)"
        )
        for (cutoff_date,) in self.tables.sql(weekly_cutoffs_sql).fetchall():
            snapshot = self.tables.sql(
                f"FROM bank_transactions WHERE load_date <= '{cutoff_date}'"
            )
            connection = duckdb.connect().register(
                "bank_transactions", snapshot.to_arrow_table()
            )
            rows += [
                (cutoff_date, *row)
                for row in connection.sql(reporting_sql.PUBLISH_REPORTS).fetchall()
            ]
        return rows

    def scan_transactions_json(self):
        rows = []
        normalized_rows = _query_raw_transactions(
            self.requests, feeds_sql.NORMALIZE_TRANSACTIONS
        )
        for request, normalized in zip(self.requests, normalized_rows, strict=True):
            invalid_fields = [
                f
                for f in FIELD_TYPES
                if normalized[f] is None and (request[f] or "").strip()
            ]
            typed_values = [normalized[field] for field in FIELDS]
            decodable = not request["malformed"]
            rows.append(
                (
                    request["request_id"],
                    decodable,
                    *typed_values,
                    "|".join(invalid_fields),
                )
            )
        return rows

    def contain_bad_records(self):
        candidates = [
            ("csv", r["file_id"], r["record_no"], "too_many_cells", r)
            for r in self.records
        ]
        for request in self.requests:
            reason = (
                "not_an_object" if (request["body"] or "").strip() else "empty_body"
            )
            candidates.append(("json", request["request_id"], 1, reason, request))
        return [(*entry, "ERROR", 0) for *entry, row in candidates if row["malformed"]]

    def result_documents(self):
        return [row[:-1] for row in self.stream_validate()]

    def stream_validate(self):
        result_columns = ("validation_status", "violations", "rules_evaluated")
        return _select_columns(
            self.answers(),
            "request_id",
            "transaction_id",
            *result_columns,
            "received_at",
        )

    def stream_end_to_end(self):
        ordered_requests = sorted(self.requests, key=lambda row: row["request_id"])
        totals = Counter()
        for request, normalized in zip(
            ordered_requests,
            _query_raw_transactions(ordered_requests, feeds_sql.NORMALIZE_TRANSACTIONS),
        ):
            event_time = request["at"] = normalized["timestamp"]
            group_key = (
                (request["account_id"], event_time.date())
                if event_time
                else request["request_id"]
            )
            totals[group_key] += Decimal(f"{max(normalized['amount'] or 0, 0):.6f}")
            request["daily_accumulated_usd"] = (
                None if request["malformed"] else float(totals[group_key])
            )
        rows, reviews = [], []
        for response in _validate_rows(ordered_requests, "daily_accumulated_usd"):
            review_count, account = None, response["account_id"]
            if response["validation_status"] == "REVIEW":
                reviews.append((account, response["at"]))
                window_start = response["received_at"] - timedelta(hours=24)
                review_count = sum(
                    review_account == account and event_time >= window_start
                    for review_account, event_time in reviews
                )
            rows.append(
                response | {"recent": review_count, "alert": (review_count or 0) > 3}
            )
        result_columns = (
            "validation_status",
            "violations",
            "rules_evaluated",
            "recent",
            "alert",
        )
        return _select_columns(
            rows, "request_id", "account_id", "daily_accumulated_usd", *result_columns
        )

    def stream_rule_health(self):
        hourly_counts = {}
        for response in self.answers():
            hour = response["received_at"].replace(minute=0, second=0, microsecond=0)
            metric_keys = [
                "all",
                response["validation_status"],
                *response["violated_rules"].split("|"),
            ]
            hourly_counts.setdefault(hour, Counter()).update(metric_keys)
        return [
            (
                hour,
                rule,
                counts["all"],
                counts["ERROR"],
                counts["REJECTED"],
                counts[rule],
                counts[rule] / counts["all"],
            )
            for hour, counts in hourly_counts.items()
            for rule in RULE_IDS
        ]

    def answers(self):
        return _validate_rows(
            self.requests, f"coalesce({nan_to_null('daily_accumulated_usd')}, v_amount)"
        )


def _to_dicts(relation) -> list[dict]:
    return [
        dict(zip(relation.columns, row))
        for row in collect_rows(relation.to_arrow_table())
    ]


def _select_columns(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def _register_raw_transactions(rows: list[dict]) -> duckdb.DuckDBPyConnection:
    numbered_rows = [row | {"ingest_seq": i} for i, row in enumerate(rows)]
    schema = SCHEMAS["raw_transactions"] + ", daily_accumulated_usd double"
    return duckdb.connect().register(
        "raw_transactions", arrow_table(schema, numbered_rows)
    )


def _query_raw_transactions(rows: list[dict], statement: str) -> list[dict]:
    """Run a SQL statement with ``rows`` registered as the ``raw_transactions`` table."""
    connection = _register_raw_transactions(rows)
    return _to_dicts(connection.sql(f"{statement} ORDER BY ingest_seq"))


def _validate_rows(rows: list[dict], total_expr: str = "day_total") -> list[dict]:
    statement = f"{screening_sql.feed_with_reasons(total_expr)} SELECT {', '.join(ERROR)} FROM results"
    verdicts = _query_raw_transactions(rows, statement)
    return [
        row | (ERROR if row["malformed"] else verdict)
        for row, verdict in zip(rows, verdicts)
    ]


def _apply_python_rules(record: dict, sql_result: dict) -> tuple[str, list[dict], int]:
    """Evaluate the ten-rule chain: two custom rules plus the results of the eight built-in ones."""
    violations_by_rule = {
        violation["rule_id"]: violation for violation in record["violations"]
    }

    def add_violation(rule_id, severity, message, field=None):
        message = message if field else f"Internal error evaluating rule: {message}"
        violations_by_rule[rule_id] = dict(
            rule_id=rule_id, severity=severity, message=message, field=field
        )

    if not sql_result["v_balance"]:
        add_violation("CX-003", "MEDIA", "no balance")
    elif sql_result["day_total"] > sql_result["v_balance"]:
        add_violation("CX-003", "MEDIA", "Total exceeds balance", "balance_before")
    if max(record["memo"] or " ") > "\x7f":
        add_violation("CX-004", "CRITICA", "not ASCII")
    elif "GIFT" in (record["memo"] or "").upper():
        add_violation("CX-004", "CRITICA", "Gift memo", "memo")

    chain = [*RULE_IDS[:3], "CX-003", *RULE_IDS[3:6], "CX-004", *RULE_IDS[6:]]
    critical_positions = [
        chain.index(rule) + 1
        for rule in violations_by_rule
        if violations_by_rule[rule]["severity"] == "CRITICA"
    ]
    rules_evaluated = min(critical_positions, default=len(chain))
    violations = [
        violations_by_rule[rule]
        for rule in chain[:rules_evaluated]
        if rule in violations_by_rule
    ]
    review_rule_ids = ("RG-005", "RG-007", "CX-003", "CX-004")
    is_review_only = all(
        violation["rule_id"] in review_rule_ids and violation["field"]
        for violation in violations
    )
    return (
        ("REVIEW" if is_review_only else "REJECTED") if violations else "APPROVED",
        violations,
        rules_evaluated,
    )


def _count_report_rows(records: list[dict]) -> dict[str, int]:
    connection = _register_raw_transactions(records)
    typed_results = connection.sql(feeds_sql.SCAN_RESULTS)
    history = typed_results.select(
        f"ingest_seq, {screening_sql.FIELD_LIST}, 0 AS load_date"
    )
    history.create("bank_transactions")
    return {
        name: len(connection.sql(getattr(reporting_sql, name.upper())))
        for name in REPORTS
    }
