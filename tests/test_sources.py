"""Tests for reading and writing CSV and JSON. All malformed inputs here are synthetic."""

import csv
import gzip
import io
import json
import random
import re
from collections import Counter

import pytest

from ledgersieve import Policy, validate
from ledgersieve.jobs import batch
from ledgersieve.operators.requests import build_responses
from ledgersieve.schema import FIELDS
from ledgersieve.sources import csv_records as cutting
from ledgersieve.sources import results as saved
from ledgersieve.sources.archive import unpack_deliveries
from ledgersieve.sources.csv_files import read_csv_files
from ledgersieve.sources.json_requests import decode_bodies
from ledgersieve.sources.tables import SCHEMAS
from tests.by_hand import parse_csv_records
from tests.support import (
    VALID_TRANSACTION,
    assert_same_rows,
    create_df,
    collect_rows,
    text_transactions,
    transactions,
    utc,
    values,
)

TEXT_FRAGMENTS = [",", '"', "\n", "\r\n", "\r", " ", "\\", "a", "bc", "\xe9", "#", "\t"]
TEXT_FRAGMENTS += [
    "\N{LINE SEPARATOR}",
    "\0",
    "\x85",
    "\N{BOM}",
    "\N{GRINNING FACE}",
    "'",
    "null",
]
TEXT_FRAGMENTS += ["\uffff"]


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5, 9, 120])))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_csv_reader_matches_standard_parser(any_session, pack, tmp_path):
    rng, expected = random.Random(8), []
    line_ending_sets = [["\n"], ["\r\n\r\n"], ["\r\n", "\n", "\n\n", "\n\r\n"]]
    for file_index, line_endings in enumerate(line_ending_sets):
        buffer, name = io.StringIO(), f"{file_index}.csv" + ".gz" * (pack is not bytes)
        field_counts = rng.choices([1, 2, 3, 3, 3, 4, 40], k=150)
        rows = [
            rng.sample("abc", 3),
            *([generate_edge_case_text(rng) for _ in range(n)] for n in field_counts),
        ]
        rows.insert(9, ["longer than the parser's buffer,\r\n" * 70_000, "x"])
        for row in rows:
            csv.writer(buffer, lineterminator=rng.choice(line_endings)).writerow(row)
        (tmp_path / name).write_bytes(pack(buffer.getvalue().encode("utf-8-sig")))
        expected += [
            (name, *row.values())[:-1]
            for row in parse_csv_records(buffer.getvalue(), "abc")
        ]
    records_df = read_csv_files(any_session, str(tmp_path), list("abc"))
    actual_df = records_df.select("file_name", "record_no", *"abc", "malformed")
    assert_same_rows(collect_rows(actual_df), expected)


def test_malformed_files_are_read_without_errors_or_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cutting, "_PATHS_AT_ONCE", 4)
    rng = random.Random(10)
    fragments = ['"', '"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "text"]
    contents = {
        "stray": b'a,b\n1,pipe 5"\n' + b"next,2\n" * 50,
        "unclosed": b'a,b\nfirst,1\n"oops,2\nnext,3',
        "binary": b"a,b\n\xff\xfe,4\n",
        "commas": b"a,b\n" + b"," * 50_000 + b"\nnext,2\n" + b"," * 100,
        "noise": "".join(["a,b\n", *rng.choices(fragments, k=1500)]).encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(content))
    records_df = read_csv_files(spark, map(str, tmp_path.iterdir()), ["a", "b"])
    actual = values(records_df, "file_name", "a", "b", "record_text", by="record_no")
    rows_by_file = {
        file.name: [r[1:] for r in actual if r[0] == file.name]
        for file in tmp_path.iterdir()
    }
    assert all(rows_by_file[name] == rows_by_file[f"{name}.gz"] for name in contents)
    assert rows_by_file["stray"] == [
        ("1", 'pipe 5"', None),
        *[("next", "2", None)] * 50,
    ]
    assert rows_by_file["unclosed"] == [
        ("first", "1", None),
        (None, None, '"oops,2\nnext,3'),
    ]
    assert rows_by_file["binary"] == [("\N{REPLACEMENT CHARACTER}" * 2, "4", None)]
    assert [text for *_, text in rows_by_file["commas"]] == [
        "," * 50_000,
        None,
        "," * 100,
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_quoting_does_not_affect_next_file(spark, tmp_path, multiline):
    session = spark.newSession()
    rng = random.Random(11)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    fragments = [
        '"',
        '""',
        ',"',
        '",',
        '" ',
        ",",
        "\n",
        "\r\n",
        "\r",
        "x",
        "\uffff",
        "\0",
    ]
    for size in range(20, 320):
        noise = "".join(["a,b\n", *rng.choices(fragments, k=size)]).encode()[:size]
        (tmp_path / f"noise-{size}").write_bytes(noise)
        (tmp_path / f"sound-{size}").write_text("a,b\n1,2".ljust(size, "\n"))
    records_df = read_csv_files(session, str(tmp_path), ["a", "b"], multiline=multiline)
    actual = collect_rows(
        records_df.select("file_name", "record_no", "a", "b", "malformed")
    )
    assert [row[1:] for row in actual if "sound" in row[0]] == [
        (1, "1", "2", False)
    ] * 300


def test_file_is_split_across_tasks_when_multiline_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = ["b,a", *(f'"{i},",{i}' for i in range(1, 400)), '"oops,1', "next,401"]
    (tmp_path / "large.csv").write_bytes("\r\n\n".join(lines).encode("utf-8-sig"))
    assert (
        cutting.CsvRecords.read(
            session, [str(tmp_path)], multiline=False
        ).blocks.count()
        > 8
    )
    records_df = read_csv_files(session, str(tmp_path), multiline=False)
    expected = [(i, str(i), f"{i},") for i in range(1, 400)]
    expected += [(400, None, None), (401, "401", "next")]
    assert values(records_df, "record_no", "a", "b", by="record_no") == expected


def test_large_file_is_split_only_when_records_are_preserved(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(12)
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    buffer = io.StringIO()
    for field_count in rng.choices([1, 2, 2, 2, 3], k=300):
        row = [
            generate_edge_case_text(rng).replace("\n", "") for _ in range(field_count)
        ]
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        ).writerow(row)
    splittable = (
        f"a,b\n{buffer.getvalue()}".encode("utf-8-sig") + b'\xff,pipe 5"\n \n1,\xfe,3\n'
    )
    contents = {
        "flat": splittable,
        "one break+%": splittable + b'"two\nlines",2\n' + splittable,
        "small": b"a\n1",
    }
    fragments = ['"', '""', ',"', '",', '" ', ",", "\r", "x", "\uffff", "\0"]
    for i in range(80):
        noise = "".join(rng.choices(fragments, k=1 + i % 8))
        contents[f"noise-{i}"] = f'a,b\n{noise}\n"next",2\n{"x" * 2000}\n3,4'.encode()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    blocks_df = cutting.CsvRecords.read(session, [str(tmp_path)], multiline=True).blocks
    block_counts = Counter(
        path.rpartition("/")[2] for path in values(blocks_df, "file_path", by="block")
    )
    assert (
        block_counts["flat"] > 4
        and block_counts["one%20break+%25"] == block_counts["small"] == 1
    )
    assert {block_counts[f"noise-{i}"] for i in range(80)} == {1, 2}
    assert_same_rows(
        *(collect_rows(read_csv_files(s, str(tmp_path))) for s in (session, spark))
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_record_with_a_million_fields_is_marked_malformed(spark, tmp_path, multiline):
    (tmp_path / "1.csv").write_text(f"a,b\n1,2\n{',' * 1_000_000}\n3,4\n")
    records_df = read_csv_files(spark, str(tmp_path), multiline=multiline)
    actual_df = records_df.selectExpr(
        "record_no", "a", "malformed", "length(record_text)"
    )
    expected = [
        (1, "1", False, None),
        (2, None, True, 1_000_000),
        (3, "3", False, None),
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_columns_are_discovered_across_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("b,a,record_no\n1,2\n")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b"a,,my note,B\n3,4,5,6\n"))
    records_df = read_csv_files(spark, str(tmp_path))
    assert records_df.columns[4:-2] == [
        "b",
        "a",
        "input_record_no",
        "(empty)",
        "my note",
        "B (2)",
    ]
    actual = values(records_df, "b", "a", "(empty)", "B (2)", by="file_name")
    assert actual == [("1", "2", None, None), (None, "3", "4", "6")]


def test_csv_job_preserves_values_with_duplicate_reserved_or_wide_headers(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(
        "c0,violations,rules_evaluated,c0\n5,mine,ours,6\n"
    )
    wide_header = ",".join(f"c{i}" for i in range(1001))
    (tmp_path / "in" / "2.csv").write_text(f"{wide_header}\nfirst{',' * 1000}last\n")
    run = batch.validate_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    columns = ("violations", "input_rules_evaluated", "c0", "c0 (column 4)", "c1000")
    assert values(run.results, *columns, by="file_name") == [
        ("mine", "ours", "5", "6", None),
        (None, None, "first", None, "last"),
    ]


def test_every_json_file_and_line_gets_a_traceable_response(spark, tmp_path):
    source = tmp_path / "in box"
    source.mkdir()
    (source / "a.json").touch()
    (source / "b c.json").write_text("{}\n\n{\n")
    (source / "d.json").write_text("{}")
    per_file_df = batch.process_json_files(spark, str(source), str(tmp_path / "files"))
    assert values(per_file_df, "status", by="file_path") == [
        "ERROR",
        "ERROR",
        "REJECTED",
    ]
    per_line_df = batch.process_json_files(
        spark, str(source), str(tmp_path / "lines"), lines=True
    )
    responses = sorted(collect_rows(per_line_df.select("line_no", "status")))
    assert responses == [(1, "REJECTED"), (1, "REJECTED"), (3, "ERROR")]


def test_only_configured_null_markers_are_read_as_null(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a\nNA\nn/a\n")
    records_df = read_csv_files(spark, str(tmp_path), missing=["n/a"])
    assert values(records_df, "a", by="record_no") == ["NA", None]


def test_unpack_deliveries_preserves_bytes_file_ids_and_names(spark, tmp_path):
    timestamp = utc("2025-03-01")
    files = [
        (-1, "../x y+%.csv", timestamp, "a\r\n1"),
        (7, "_\xe9.gz", timestamp, "a\n2\n"),
        (8, "z", timestamp, "a"),
    ]
    folder = unpack_deliveries(
        create_df(spark, SCHEMAS["csv_files"], files), str(tmp_path / "in box")
    )
    written_contents = sorted(
        path.read_bytes() for path in (tmp_path / "in box").iterdir()
    )
    assert written_contents == sorted(content.encode() for *_, content in files)
    ids_and_names = values(
        read_csv_files(spark, folder), "file_id", "file_name", by="file_id"
    )
    assert ids_and_names == [file[:2] for file in files[:2]]


def test_json_fields_preserve_raw_text(spark):
    expected_by_body = {
        '{"amount": 1.50}': "1.50",
        '{"amount": -0 }': "-0",
        '{"amount": 12E+400}': "12E+400",
        '{"memo": "\\\\\\" 7,", "amount": "\\u0031 [2]"}': "1 [2]",
        '{"amount": [1, {"amount": 2.5}, "a b"]}': '[1,{"amount":2.5},"a b"]',
        '{"amount": ": 5, \\"x\\": 6}"}': ': 5, "x": 6}',
        '{"amount": [1e999, -0.10, "7"]}': '[1e999,-0.10,"7"]',
        '{"amount": true}': "true",
        '{"amount": 1, "amount": 2}': "2",
        '{"inner": {"amount": 1}, "AMOUNT": 1}': None,
        '{"memo": "' + "\\n9" * 50_000 + '", "amount": 3.0}': "3.0",
    }
    decoded_df = decode_bodies(
        create_df(spark, "id bigint, body string", enumerate(expected_by_body))
    )
    assert values(decoded_df, "amount", by="id") == list(expected_by_body.values())
    assert all(values(decoded_df, "decodable", by="id"))


def test_results_round_trip_as_standard_csv(spark, tmp_path):
    rng = random.Random(9)
    memos = [generate_edge_case_text(rng) for _ in range(400)]
    input_df = text_transactions(
        spark, *({"memo": memo, "currency": memo} for memo in memos)
    )
    input_df = input_df.select("memo", *input_df.columns[:-1])
    written_df = saved.write_results_csv(validate(input_df), str(tmp_path / "out"))

    rows = []
    for part in (tmp_path / "out").glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    rows.sort(key=lambda row: int(row["ingest_seq"]))
    assert [row["memo"] for row in rows] == memos
    assert list(rows[0])[-7:] == [
        "validation_status",
        "violated_rules",
        "violation_count",
        "violations_json",
        "rules_evaluated",
        "processing_ms",
        "evaluated_at",
    ]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", rows[0]["evaluated_at"])
    for df in (written_df, saved.read_results_csv(spark, str(tmp_path / "out"))):
        memos_by_seq = {
            int(seq): memo for seq, memo in values(df, "ingest_seq", "memo")
        }
        assert memos_by_seq == {i: memo or None for i, memo in enumerate(memos)}


def test_typed_values_round_trip_through_results_csv(spark, tmp_path):
    pre_epoch = utc("1969-12-31T23:59:59.000001")
    edge_case = {
        "amount": 1e-7,
        "balance_before": float("-inf"),
        "timestamp": pre_epoch,
    }
    results_df = validate(transactions(spark, {}, edge_case))
    loaded_df = saved.register_results_view(
        saved.write_results_csv(results_df, str(tmp_path / "out"))
    )
    assert values(loaded_df, *FIELDS, "violations") == values(
        results_df, *FIELDS, "violations"
    )
    assert (
        spark.sql("SELECT max(amount) FROM validation_results").first()[0]
        == VALID_TRANSACTION["amount"]
    )


def test_result_documents_contain_all_six_keys(spark, tmp_path):
    timestamp = utc("2025-03-01")
    requests_df = create_df(
        spark,
        SCHEMAS["validation_requests"],
        [(1, timestamp, "{}"), (1, timestamp, "{}"), (2, timestamp, "{")],
    )
    batch.process_request_log(requests_df, str(tmp_path / "out"))
    lines = "".join(
        part.read_text() for part in (tmp_path / "out").glob("*.json")
    ).splitlines()
    documents = sorted(
        map(json.loads, lines), key=lambda document: document["request_id"]
    )
    keys = "transaction_id status evaluated_at violations rules_evaluated processing_ms".split()
    assert [list(document)[1:] for document in documents] == [keys, keys]
    verdicts = [
        (document["status"], document["rules_evaluated"]) for document in documents
    ]
    assert verdicts == [("REJECTED", 1), ("ERROR", 0)]


def test_quarantine_preserves_original_text_and_reports_counts_per_source(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text('amount\n1\n2,"too, many"\n3\n')
    timestamp = utc("2025-03-01")
    request_rows = [(1, timestamp, "{}"), (2, timestamp, "[]"), (2, timestamp, "[]")]
    requests_df = create_df(spark, SCHEMAS["validation_requests"], request_rows)
    records_df = read_csv_files(spark, str(tmp_path / "in.csv"))
    quarantine = batch.quarantine_bad_records(
        records_df, requests_df, str(tmp_path / "out")
    )
    assert values(quarantine.records, "original_text", by="source") == [
        '2,"too, many"',
        "[]",
    ]
    assert quarantine.counts["csv"] == {"read": 3, "set_aside": 1}
    assert quarantine.counts["json"] == {"read": 3, "set_aside": 1}


def test_valid_input_is_counted_when_nothing_is_quarantined(spark, tmp_path):
    (tmp_path / "in.csv").write_text("amount\n1\n")
    requests_df = create_df(
        spark, SCHEMAS["validation_requests"], [(1, utc("2025-03-01"), "{}")]
    )
    records_df = read_csv_files(spark, str(tmp_path / "in.csv"))
    quarantine = batch.quarantine_bad_records(
        records_df, requests_df, str(tmp_path / "out")
    )
    assert list(quarantine.counts.values()) == [{"read": 1, "set_aside": 0}] * 2


def test_policy_can_require_fields_outside_transaction_schema(spark):
    bodies = [
        json.dumps(VALID_TRANSACTION | extra, default=str)
        for extra in ({"channel": "web"}, {})
    ]
    requests_df = create_df(spark, "request_id bigint, body string", enumerate(bodies))
    responses_df = build_responses(
        requests_df, Policy(required_fields=("channel", "request_id"))
    )
    assert values(responses_df, "status", by="request_id") == ["APPROVED", "REJECTED"]
