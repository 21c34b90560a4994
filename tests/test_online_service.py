"""Tests for the online service's review counts against brute-force counts on synthetic data."""

import json
import random
from datetime import timedelta

from ledgersieve.operators.arrival_counts import count_arrived_since
from ledgersieve.sources.tables import SCHEMAS
from ledgersieve.streaming import daily_limit, online_service
from ledgersieve.streaming.batches import replay
from tests.support import VALID_TRANSACTION, create_df, collect_rows, values

ROWS = "arrival bigint, account_id string, timestamp timestamp, since timestamp"


def hours(count):
    return VALID_TRANSACTION["timestamp"] + timedelta(hours=count)


def test_counts_handle_out_of_order_events(any_session):
    rng = random.Random(3)
    times = [None, *map(hours, range(25))]
    accounts = ["hot"] * 12 + ["a", "b", None]
    rows = [
        (i, rng.choice(accounts), *rng.choices(times, k=2)) for i in range(-40, 150)
    ]
    rows.append((150, "alone", hours(1), hours(1)))
    history_df, batch_df = (
        create_df(any_session, ROWS, part) for part in (rows[:40], rows[40:])
    )
    counts_df = count_arrived_since(batch_df, history_df.drop("since"), "arrival", "n")
    assert dict(collect_rows(counts_df)) == {
        i: sum(
            bool(j <= i and other_account == account and ts and since and ts >= since)
            for j, other_account, ts, _ in rows
        )
        for i, account, _, since in rows[40:]
    }


def test_totals_and_alerts_persist_across_micro_batches(spark):
    def make_request(request_id, event_hour, received_hour):
        body = VALID_TRANSACTION | {
            "country_code": "VE",
            "timestamp": hours(event_hour),
        }
        return request_id, hours(received_hour), json.dumps(body, default=str), 1e9

    requests = [
        make_request(*row)
        for row in [(1, 0, 0), (2, 1, 1), (3, -48, 2), (4, 2, 3), (5, 3, 24)]
    ]
    requests += [make_request(6, 4, 25.5), requests[0]]
    requests_df = create_df(spark, SCHEMAS["validation_requests"], requests)
    output_dir = replay(requests_df, "request_id", online_service.start_service)
    responses_df = online_service.read_responses(spark, output_dir)
    assert values(responses_df, "review_tx_24h", by="request_id") == [1, 2, 2, 3, 4, 3]
    assert values(responses_df, "day_total", by="request_id") == [
        240,
        480,
        240,
        720,
        960,
        1200,
    ]
    assert collect_rows(online_service.read_alerts(spark, output_dir)) == [
        (5, hours(24), "a-1", "t-1", 4)
    ]
    assert values(
        daily_limit.read_day_totals(spark, output_dir), "n_tx", by="tx_date"
    ) == [1, 5]
