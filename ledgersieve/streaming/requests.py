"""Streaming jobs over validation requests: responses, fraud scores and health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.fraud.model import Scorecard
from ledgersieve.functions import clock
from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.operators.effectiveness import is_rule_reported
from ledgersieve.operators.requests import build_responses, validate_requests
from ledgersieve.operators.rules import build_rules
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.sources.results import to_result_documents
from ledgersieve.storage import materialize
from ledgersieve.streaming import batches, change_log

_REQUEST_COLUMNS = ("request_id", "received_at")


def deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate on ``request_id``, however late a duplicate arrives. State holds only the IDs."""
    return requests.dropDuplicates(["request_id"])


def start_answering(
    requests: DataFrame, output: str, policy: Policy = SHIPPED, every: str | None = None
) -> StreamingQuery:
    """Append one result document for each request as it arrives."""
    documents = to_result_documents(
        build_responses(
            deduplicate_request_stream(requests), policy, keep=_REQUEST_COLUMNS
        )
    )
    return batches.create_stream_writer(documents, output, every).start(
        f"{output}/documents", "parquet"
    )


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the result documents written so far."""
    return spark.read.parquet(f"{output}/documents")


def start_scoring(
    requests: DataFrame,
    output: str,
    model_path: str,
    policy: Policy = SHIPPED,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request's validation status and fraud score. ERROR rows get a null score."""
    scorecard = Scorecard.load(requests.sparkSession, model_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be consumed, or Spark would not commit its state.
        scored = scorecard.score(materialize(batch))
        scores = scored.select(
            *_REQUEST_COLUMNS, "status", *named(score="IF(decodable, score, NULL)")
        )
        batches.append_once(
            batch.sparkSession, f"{output}/scores", batch_id, lambda: scores
        )

    validated = validate_requests(
        deduplicate_request_stream(requests), policy, reasons=False
    ).drop("body")
    return batches.start(validated, output, process_batch, every)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the validation statuses and fraud scores written so far."""
    return batches.read_appended_batches(spark, f"{output}/scores")


def start_health_metrics(
    requests: DataFrame, output: str, policy: Policy = SHIPPED, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of requests, errors, rejections and violations per rule."""
    rule_ids = [literal(rule.rule_id) for rule in build_rules(policy)]
    rule_counts_sql = ", ".join(
        f"{rule_id}, count_if({is_rule_reported(rule_id)})" for rule_id in rule_ids
    )
    count_exprs = named(
        requests="count(*)",
        errors="count_if(status = 'ERROR')",
        rejected="count_if(status = 'REJECTED')",
        by_rule=f"map({rule_counts_sql})",
    )
    validated = validate_requests(
        deduplicate_request_stream(requests), policy, reasons=False
    )
    hourly_counts = validated.groupBy(
        *named(hour_start=clock.hour_start("received_at"))
    ).agg(*count_exprs)
    metrics = hourly_counts.selectExpr(
        "*", "explode(by_rule) AS (rule_id, violations)"
    ).drop("by_rule")
    return change_log.start(metrics, output, "metrics", every)


def read_health_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts and violation rate per rule for each UTC hour that had requests."""
    metrics = change_log.current(
        spark.read.parquet(f"{output}/metrics"), ["hour_start", "rule_id"]
    )
    return extend(metrics, violation_rate="violations / requests")
