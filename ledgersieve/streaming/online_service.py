"""End-to-end streaming job that turns JSON requests into responses, daily totals and alerts.

The output holds ``answers`` and ``alerts``, partitioned by batch, and the lookup state for later
batches, ``day_totals`` and ``reviews``, partitioned by day. A batch reads only state written by
earlier batches, so replaying it always produces the same responses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions import clock
from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.operators.arrival_counts import count_arrived_since
from ledgersieve.operators.normalize import normalize
from ledgersieve.operators.period import ONE_DAY, Period
from ledgersieve.operators.reports import TOLERATED_REVIEWS
from ledgersieve.operators.requests import decode_requests
from ledgersieve.operators.skew import filter_by_matching_keys
from ledgersieve.operators.validation import validate_in_arrival_order
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.sources.results import to_result_documents
from ledgersieve.storage import materialize
from ledgersieve.streaming import batches, change_log
from ledgersieve.streaming.daily_limit import update_daily_totals
from ledgersieve.streaming.requests import deduplicate_request_stream

_REVIEWS_SCHEMA = "account_id string, request_id bigint, timestamp timestamp"
_ALERT_COLUMNS = (
    "request_id",
    "received_at",
    "account_id",
    "transaction_id",
    "review_tx_24h",
)


def start_service(
    requests: DataFrame,
    output: str,
    policy: Policy = SHIPPED,
    tolerated: int = TOLERATED_REVIEWS,
    every: str | None = None,
) -> StreamingQuery:
    """Respond to each distinct request in ``request_id`` order. Responses are never revised.

    The daily limit is checked against ``day_total``, the service's own running total for the
    account-day; a caller-supplied total is ignored. A REVIEW response includes ``review_tx_24h``:
    the number of the account's reviews so far whose timestamp is no more than 24 hours before this
    request was received. ``alert`` is set when that count exceeds ``tolerated``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be consumed, or Spark would not commit its state.
        spark = batch.sparkSession
        decoded = materialize(batch)

        def build_batch_responses() -> DataFrame:
            opening_totals, _ = update_daily_totals(decoded, output, batch_id)
            validated = materialize(_validate_requests(decoded, policy, opening_totals))
            review_counts = _update_review_counts(
                validated.where("status = 'REVIEW'"), output, batch_id
            )
            with_counts = validated.drop("timestamp").join(
                review_counts, "request_id", "left"
            )
            is_burst = f"(review_tx_24h > {literal(tolerated)}) IS TRUE"
            return to_result_documents(extend(with_counts, alert=is_burst))

        responses = batches.append_once(
            spark, f"{output}/answers", batch_id, build_batch_responses
        )
        alerts = responses.where("alert").select(*_ALERT_COLUMNS)
        batches.append_once(spark, f"{output}/alerts", batch_id, lambda: alerts)

    deduplicated = deduplicate_request_stream(
        requests.select("request_id", "received_at", "body")
    )
    return batches.start(
        decode_requests(deduplicated, policy).drop("body"), output, process_batch, every
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the result documents, each with its account, daily total, review count and alert."""
    return batches.read_appended_batches(spark, f"{output}/answers")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests that have raised an alert so far."""
    return batches.read_appended_batches(spark, f"{output}/alerts")


def _validate_requests(
    decoded: DataFrame, policy: Policy, opening_totals: DataFrame | None
) -> DataFrame:
    results = validate_in_arrival_order(
        decoded,
        policy,
        opening=opening_totals,
        order=["request_id"],
        unreadable="undecodable",
    )
    return normalize(results, ["timestamp"]).select(
        *("request_id", "received_at", "account_id", "transaction_id", "timestamp"),
        *named(
            day_total="IF(decodable, daily_accumulated_usd, NULL)",
            status="validation_status",
        ),
        *("violations", "rules_evaluated"),
    )


def _update_review_counts(reviews: DataFrame, output: str, batch_id: int) -> DataFrame:
    """Log the batch's reviews and return ``review_tx_24h`` for each ``request_id``."""
    spark = reviews.sparkSession
    path = f"{output}/reviews"
    dated_reviews = reviews.select("account_id", "request_id", "timestamp").where(
        "timestamp IS NOT NULL"
    )
    lookback = Period(
        reviews.selectExpr("unix_micros(min(received_at))").first()[0], ONE_DAY
    )
    change_log.append(dated_reviews, path, batch_id, day=clock.utc_date("timestamp"))
    if lookback.anchor is None:
        return reviews.select("request_id", *named(review_tx_24h="0L"))

    logged_reviews = change_log.read_days(
        spark, path, _REVIEWS_SCHEMA, lambda day: day >= lookback.first_day
    )
    prior_reviews = filter_by_matching_keys(
        logged_reviews.where(f"batch < {batch_id}"), reviews, ["account_id"]
    ).distinct()
    window_start = f"timestamp_micros(unix_micros(received_at) - {literal(clock.duration_micros(ONE_DAY))})"
    current_reviews = reviews.select(*dated_reviews.columns, *named(since=window_start))
    return count_arrived_since(
        current_reviews, prior_reviews, "request_id", "review_tx_24h"
    )
