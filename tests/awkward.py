"""Small edge-case tables. All data is synthetic and deliberately corrupted.

The data is skewed: a third of the transactions belong to one account on one day, and half of those
share a timestamp and an ID. Deliveries arrive out of order, and values fall on rule boundaries.
"""

import csv
import io
import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgersieve.schema import FIELDS
from ledgersieve.sources.tables import SCHEMAS
from tests.support import arrow_table, utc

INF, NAN = float("inf"), float("nan")
START = utc("2025-03-01T00:00:00")
LATEST = START + timedelta(days=11, hours=3)

EDGE_CASE_VALUES = {
    "transaction_id": [None, "", " \N{EM SPACE}", "t-7 ", "T-7"],
    "account_id": [
        None,
        "",
        " ",
        "A-1",
        "a-1 ",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ],
    "amount": [
        None,
        NAN,
        0.0,
        -0.0,
        -1250.005,
        0.1234567,
        5e3,
        8e3,
        1e4,
        5e4,
        3e12,
        INF,
        -INF,
    ],
    "currency": [
        None,
        "",
        "eur",
        "\xa0GBP\t",
        "XXX",
        "USD\N{ZERO WIDTH SPACE}",
        "it's \\ 100%s",
    ],
    "transaction_type": [None, "", "transfer ", "Deposit", "REFUND", "DEP\xd3SITO"],
    "timestamp": [
        None,
        utc("1969-12-31T23:59:59.999999"),
        utc("1969-12-31T03:00:00"),
        LATEST,
        LATEST - timedelta(hours=24),
        LATEST - timedelta(hours=168),
        LATEST - timedelta(hours=168, microseconds=1),
    ],
    "country_code": [None, "", "NA", "ir", " KP ", "IRN"],
    "merchant_category": [
        None,
        "",
        "Books",
        "(sin categoria)",
        'a.b,"c"`',
        "transaction_type",
    ],
    "account_age_days": [None, -1, 29, 30, 364, 365, 2**63 - 1],
    "daily_tx_count": [None, -1, 20, 21, -(2**63)],
    "is_flagged": [None],
    "balance_before": [None, NAN, 0.0, -0.0, -0.004, 5e3, INF, -INF],
}

EDGE_CASE_TEXTS = {
    "amount": [
        " 12.50\xa0",
        "1_250.00",
        "1.25e+4",
        "+.5",
        "7.",
        "-Infinity",
        "1,000",
        "12d",
        "_4",
    ],
    "timestamp": [
        "20250305T031500Z",
        "2025-03-05",
        "2025-03-05T03",
        "2025-03-04 23:15-0400",
        "2025-03-05T23:59:59,1234567+21",
        "2025-02-30T10:00:00Z",
        "2025-03-05T24:00:00Z",
        "2025",
        "03:15:00",
    ],
    "account_age_days": [
        "0022",
        "22.0",
        "22.5",
        "1e1",
        "inf",
        "1e19",
        "9007199254740993",
    ],
    "daily_tx_count": [" 25 ", "2_5", "many", "true"],
    "is_flagged": ["TRUE", " 1", "0", "pending", ""],
    "balance_before": ["nan", "", "\t", "1e-7"],
}
MEMOS = [
    None,
    None,
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    "c:\\dir\\",
    '\\"',
    "#1",
]
MEMOS += ["two\nlines", "two\r\nlines", "\n\n", '"\n",\n"', "end\r", "long, " * 900]

MALFORMED_BODIES = [
    None,
    "",
    "\N{EM SPACE}",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{'amount': 1}",
]
MALFORMED_BODIES += [
    '{"amount": 1,}',
    '{"amount": 01}',
    "{} OK",
    "{}{}",
    "{},{}",
    "{}]",
    '{"a": "x',
]
MALFORMED_BODIES += [
    "{1: 2}",
    '{"a": "tab\there"}',
    '{"a": 1 /* note */}',
    '{"amount": +1}',
]
EDGE_CASE_BODIES = [
    "{}",
    ' \n{"amount": 1, "amount": null}\r\n',
    '{"\\u0061mount": -0, "Amount": 5}',
]
EDGE_CASE_BODIES += [
    '{"transaction_id": 12.50, "amount": 1e400}',
    '{"tx": {"amount": 5}}',
]
EDGE_CASE_BODIES += [
    '{"transaction_id": [1.50, {"2": -1e999, "x": "3 \\" 4"}, 0.12345678901234567890]}'
]
EDGE_CASE_JSON_VALUES = [
    True,
    [],
    [2025, 3.5, "x y"],
    {"amount": 5, "\xe9": [None]},
    "[1, 2]",
    20250305,
]

POLICIES = [
    {
        "policy_id": 5,
        "environment": "production",
        "day": 2,
        "daily_limit_usd": 20_000.0,
    },
    {"policy_id": 2, "environment": "production", "day": 4.125, "max_daily_tx": 0},
    {
        "policy_id": 3,
        "environment": "production",
        "day": 4.125,
        "disabled_rules": ["RG-001", "rg-002", "RG-099", None],
        "allowed_currencies": ["usd", None, "it's \\ 100%S", "${spark.master}"],
        "high_risk_countries": ["na", "VE"],
        "start_hour_utc": 0,
        "required_fields": ["country_code", "is_flagged", "load_date", "amount"],
    },
    {
        "policy_id": 7,
        "environment": "Production",
        "day": 9,
        "required_fields": ["channel"],
    },
    {
        "policy_id": 8,
        "environment": "staging",
        "day": 1,
        "start_hour_utc": 22,
        "debit_types": [],
    },
    {"policy_id": 9, "environment": "sandbox", "day": 1, "allowed_currencies": []},
    {
        "policy_id": -1,
        "environment": "sandbox",
        "day": 1,
        "required_fields": [],
        "valid_transaction_types": [],
    },
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    history = _history(rng, 600)
    policies = [
        p | {"effective_from": START + timedelta(days=p["day"])} for p in POLICIES
    ]
    tables = {
        "bank_transactions": history,
        "raw_transactions": _generate_transactions(rng, 400),
        "csv_files": _generate_deliveries(rng),
        "validation_requests": _generate_requests(rng),
        "supplied_totals": _generate_claims(rng, history),
        "rule_policies": policies,
        "review_decisions": _generate_decisions(rng, history),
        "exchange_rates": _generate_rates(rng),
    }
    return _write_tables(folder, tables)


def write_empty_tables(folder: Path) -> Path:
    return _write_tables(folder, dict.fromkeys(SCHEMAS, []))


def _write_tables(folder: Path, tables: dict[str, list]) -> Path:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet", 250
        )
    return folder


def _history(rng: random.Random, size: int) -> list[dict]:
    rows = []
    for seq in rng.sample(range(-50, 10 * size), size):
        row = {
            "ingest_seq": seq,
            "transaction_id": f"t-{rng.randrange(3 * size)}",
            "account_id": f"a-{rng.randrange(7)}",
            "amount": round(rng.lognormvariate(7.5, 1.7), 2),
            "currency": rng.choice(["USD", "DOP"]),
            "transaction_type": rng.choice(
                ["PAYMENT", "TRANSFER", "WITHDRAWAL", "DEPOSIT"]
            ),
            "timestamp": LATEST - timedelta(hours=int(rng.triangular(0, 267, 0))),
            "country_code": rng.choice(["ES", "VE", "CU"]),
            "merchant_category": rng.choice(["books", "fuel", "betting"]),
            "account_age_days": rng.choice([3, 90, 900, 900]),
            "daily_tx_count": rng.randrange(1, 28),
            "is_flagged": rng.random() < 0.2,
            "balance_before": round(rng.lognormvariate(10, 1), 2),
            "load_date": (START + timedelta(days=rng.randrange(2, 14))).date(),
        }
        if rng.random() < 1 / 3:
            row |= {
                "account_id": "hot",
                "timestamp": START + timedelta(days=4, hours=3),
            }
            if rng.random() < 0.5:
                row["timestamp"] += timedelta(seconds=rng.randrange(70_000))
            else:
                row |= {
                    "transaction_id": "t-7",
                    "amount": rng.choice([0.01, 333.33, 900.0]),
                }
        row |= {
            f: rng.choice(values)
            for f, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.07
        }
        if rows and rng.random() < 0.05:
            original = rng.choice(rows)
            row |= {field: original[field] for field in FIELDS}
        rows.append(row)
    return rows


def _generate_transactions(rng: random.Random, size: int) -> list[dict]:
    rows = _history(rng, size)
    for row in rows:
        row |= {
            field: None if row[field] is None else str(row[field]) for field in FIELDS
        }
        row |= {
            f: rng.choice(values)
            for f, values in EDGE_CASE_TEXTS.items()
            if rng.random() < 0.12
        }
        if rng.random() < 0.02:
            row |= dict.fromkeys(rng.sample(FIELDS, 9))
        row["memo"] = rng.choice(MEMOS)
    return rows


def _generate_deliveries(rng: random.Random) -> list[dict]:
    contents = [
        "",
        "\n",
        "amount,currency",
        '\N{BOM}\r\n"amount"\r\n\r\n5\n \n""\n,\n7,',
    ]
    for size in (3, 5, 8, 20, 150):
        header = rng.sample([*FIELDS, "memo", "note"], rng.choice([13, 14, 14]))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        records = [
            [row.get(name) for name in header]
            for row in _generate_transactions(rng, size)
        ]
        for record in [
            header,
            *records,
            header,
            records[0][:5],
            [*records[0], ""],
            records[1],
        ]:
            line_ending = rng.choice(["\n", "\r\n", "\n\n"])
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
                record
            )
        contents.append(rng.choice(["", "\N{BOM}"]) + buffer.getvalue().rstrip("\r\n"))
    names = [
        "\xe9" * 99,
        "",
        "_a/b c+%41",
        "[x]*{y}:\\",
        "d.csv",
        "D.csv",
        "\xf1.gz",
        "e",
        "f",
    ]
    files = [
        *zip(names, contents, strict=True),
        ("d.csv", contents[6]),
        ("e", contents[5]),
    ]
    ids = rng.sample(range(-20, 200), len(files))
    return [
        (file_id, name, START, content) for file_id, (name, content) in zip(ids, files)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    bodies = [*MALFORMED_BODIES, *EDGE_CASE_BODIES]
    for row in [*_generate_transactions(rng, 80), *_history(rng, 120)]:
        body = {
            field: row[field] for field in rng.sample(FIELDS, rng.choice([11, 12, 12]))
        }
        if rng.random() < 0.3:
            body[rng.choice(FIELDS)] = rng.choice(EDGE_CASE_JSON_VALUES)
        body |= {
            field: str(value)
            for field, value in body.items()
            if value in (INF, -INF, NAN)
        }
        bodies.append(json.dumps(body, default=str, indent=rng.choice([None, 2])))
    totals = [None, None, NAN, 0.0, 50_000.0, 52_400.5, INF]
    requests = [
        (i, START + timedelta(minutes=rng.randrange(4000)), body, rng.choice(totals))
        for i, body in enumerate(bodies)
    ]
    return requests + rng.choices(requests, k=20) + [requests[-1]] * 100


def _generate_claims(rng: random.Random, history: list[dict]) -> list[tuple]:
    ids = [
        row["transaction_id"] for row in history if row["transaction_id"] is not None
    ]
    totals = [None, NAN, 0.0, 100.0, 50_000.0, 50_000.01, INF]
    return [
        (rng.choice([*ids, "none"]), rng.choice(totals), rng.choice([START, LATEST]))
        for _ in range(300)
    ]


def _generate_decisions(rng: random.Random, history: list[dict]) -> list[tuple]:
    ingest_seqs = [None, -999, *(row["ingest_seq"] for row in history)]
    outcomes = ["RELEASED", "declined", "\xa0Released ", "ESCALATED", "", None]
    timestamps = [
        None,
        START,
        LATEST,
        LATEST + timedelta(hours=24),
        START + timedelta(days=9),
    ]
    decisions = [
        (i, *map(rng.choice, (ingest_seqs, timestamps, outcomes))) for i in range(1500)
    ]
    return decisions + rng.choices(decisions, k=50)


def _generate_rates(rng: random.Random) -> list[tuple]:
    currencies = ["DOP", " dop", "EUR", "USD", "", None]
    days = [None, *((START + timedelta(days=day)).date() for day in (3, 4, 7, 20))]
    rates = [None, NAN, 0.0, -1.0, INF, 0.0163934426, 0.5, 1.0812345678, 3.0]
    return [
        (i, rng.choice(currencies), rng.choice(days), rng.choice(rates))
        for i in range(80)
    ]
