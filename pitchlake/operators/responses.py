"""Apply the source API's error handling and retry policy to the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.json_text import is_valid_json
from pitchlake.functions.keys import object_key
from pitchlake.operators.skew import with_lag_lead
from pitchlake.relational import aggregate, get_latest_records, explode_flags

BRONZE_BUCKET = "bronze"

# Error handling policy: client error status codes, the maximum logged length of an error body, and
# the retry limit and minimum delay for transient failures.
CLIENT_ERRORS = (400, 401, 403, 404)
EXCERPT_LENGTH = 500
MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 30

RATE_LIMITED = "status_code = 429"
SERVER_ERROR = "status_code BETWEEN 500 AND 599"
TRANSPORT_ERROR = "status_code IS NULL"
RETRYABLE = f"({RATE_LIMITED} OR {SERVER_ERROR} OR {TRANSPORT_ERROR})"
SUCCEEDED = f"(status_code <=> 200 AND {is_valid_json('body')})"

OUTCOME_EXPR = f"""CASE
    WHEN status_code = 200 THEN if({is_valid_json("body")}, 'ok', 'invalid_json')
    WHEN status_code IN {CLIENT_ERRORS} THEN 'client_error'
    WHEN {RATE_LIMITED} THEN 'rate_limited'
    WHEN {SERVER_ERROR} THEN 'server_error'
    WHEN {TRANSPORT_ERROR} THEN 'transport_error'
    ELSE 'unexpected'
END"""

TRANSIENT_FAILURE_COUNTS = (
    f"count_if({RATE_LIMITED}) AS rate_limited",
    f"count_if({SERVER_ERROR}) AS server_errors",
    f"count_if({TRANSPORT_ERROR}) AS transport_errors",
)

# Sort key that orders responses from earliest to latest, with response_id as the tiebreaker.
RESPONSE_ORDER = ("fetched_at", "response_id")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, required ``action`` and a ``detail`` column for logging."""
    action = f"CASE WHEN outcome = 'ok' THEN 'accept' WHEN {RETRYABLE} THEN 'retry' ELSE 'fail' END"
    detail = f"""CASE
        WHEN outcome = 'rate_limited' THEN coalesce(reset_seconds, 'unknown')
        WHEN outcome NOT IN ('ok', 'transport_error') THEN left(body, {EXCERPT_LENGTH})
    END"""
    classified_df = responses.selectExpr("*", f"{OUTCOME_EXPR} AS outcome")
    return classified_df.selectExpr("*", f"{action} AS action", f"{detail} AS detail")


def with_object_metadata(responses: DataFrame) -> DataFrame:
    """Add each response's ``league``, ``resource``, ``season``, ``bucket`` and ``source_file``.

    The season is the year of the run's logical date. League, resource and source file are null if
    the topic does not match ``prefix/league/resource``.
    """

    def extract_topic_part(group_index: int) -> str:
        return rf"nullif(regexp_extract(topic, r'\A[^/]+/([^/]+)/([^/]+)\z', {group_index}), '')"

    return responses.selectExpr(
        "*",
        f"{extract_topic_part(1)} AS league",
        f"{extract_topic_part(2)} AS resource",
        "year(logical_date) AS season",
    ).selectExpr("*", f"'{BRONZE_BUCKET}' AS bucket", f"{object_key()} AS source_file")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per source file and one row per rejected response.

    Rejected responses have a non-null ``reason``. Both sets are computed in a single pass, so each
    body is validated only once.
    """
    classified_df = with_object_metadata(responses).selectExpr(
        "*", f"{OUTCOME_EXPR} AS outcome"
    )
    reason = "CASE WHEN outcome != 'ok' THEN outcome WHEN source_file IS NULL THEN 'bad_topic' END"
    return get_latest_records(
        classified_df.selectExpr("* EXCEPT (outcome)", f"{reason} AS reason"),
        by=["source_file", "if(reason IS NULL, NULL, response_id)"],
        order=RESPONSE_ORDER,
    )


def extraction_summary(responses: DataFrame) -> DataFrame:
    """Summarize attempts, transient failures and final state per run and topic."""
    state = f"""CASE
        WHEN {SUCCEEDED} THEN 'succeeded'
        WHEN {RETRYABLE} THEN 'exhausted'
        ELSE 'failed'
    END"""
    # Compute the state and body size before deduplicating to avoid shuffling response bodies.
    attempts = responses.selectExpr(
        "run_id",
        "topic",
        *RESPONSE_ORDER,
        "status_code",
        f"{state} AS state",
        "coalesce(octet_length(body), 0) AS body_bytes",
    ).distinct()
    sort_key = f"struct({', '.join(RESPONSE_ORDER)})"
    return aggregate(
        attempts,
        ["run_id", "topic"],
        "count(*) AS attempts",
        *TRANSIENT_FAILURE_COUNTS,
        "min(fetched_at) AS started_at",
        "max(fetched_at) AS ended_at",
        f"max_by(status_code, {sort_key}) AS final_status",
        f"max_by(state, {sort_key}) AS final_state",
        "sum(body_bytes) AS bytes_received",
    )


def retry_violations(
    responses: DataFrame,
    max_retries: int = MAX_RETRIES,
    delay_seconds: int = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Return one row per response and retry policy violation.

    Attempt numbers are derived from the log per run and topic, not from the worker's counter.
    """
    attempts = with_lag_lead(
        responses.selectExpr("run_id", "topic", *RESPONSE_ORDER, "status_code")
        .distinct()
        .selectExpr("*", f"{RETRYABLE} AS retryable"),
        by=["run_id", "topic"],
        slice_by="date_trunc('minute', fetched_at)",
        item=[*RESPONSE_ORDER, "retryable"],
    )
    earliest_retry = f"previous.fetched_at + INTERVAL {delay_seconds:d} SECONDS"
    violations = {
        "after_final": "NOT previous.retryable",
        "too_soon": f"previous.retryable AND fetched_at < {earliest_retry}",
        "too_many": f"position > {max_retries + 1:d}",
        "gave_up": f"next IS NULL AND retryable AND position <= {max_retries:d}",
    }
    return explode_flags(attempts, violations, "violation").selectExpr(
        "response_id",
        "violation",
        "run_id",
        "topic",
        "int(position) AS try_number",
        "status_code",
    )
