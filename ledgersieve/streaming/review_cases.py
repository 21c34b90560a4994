"""Manual review queue built from the streams of validation results and reviewer decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.functions.sql import named
from ledgersieve.operators.review_desk import filter_final_decisions
from ledgersieve.streaming import change_log

_EVENT_AGG_EXPRS = {
    "account_id": "max(account_id)",
    "violated_rules": "max(violated_rules)",
    "decisions": "count(decision_id)",
    "decided_at": "max(decided_at)",
    "final_status": """CASE max(struct(decided_at, decision_id, released)).released
        WHEN true THEN 'APPROVED' WHEN false THEN 'REJECTED' ELSE 'REVIEW' END""",
    "overturned": "(min(released) != max(released)) IS TRUE",
}


def start_review_cases(
    results: DataFrame, decision_log: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Open a case for each REVIEW result and resolve it with its latest decision.

    Both streams feed one aggregate per transaction, so a decision may arrive before its case or any
    time after it. An early decision is held in state and emitted once its case is opened.
    """
    opened_cases = results.where("validation_status = 'REVIEW'").select(
        "ingest_seq", "account_id", "violated_rules"
    )
    decisions = filter_final_decisions(decision_log).dropDuplicates(["decision_id"])
    events = opened_cases.unionByName(decisions, allowMissingColumns=True)
    cases = events.groupBy("ingest_seq").agg(*named(**_EVENT_AGG_EXPRS))
    return change_log.start(
        cases.where("violated_rules IS NOT NULL"), output, "cases", every
    )


def read_review_cases(spark: SparkSession, output: str) -> DataFrame:
    """Read the current state of each case. ``overturned`` is true if its decisions conflict."""
    return change_log.current(spark.read.parquet(f"{output}/cases"), ["ingest_seq"])
