"""The delivery log: replies of the feed endpoint and of the audit log.

Each delivered record gives one feed reply and one audit reply. The log may
hold exact repeated rows (a reply stored twice); operators that count replies
drop those first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from loanfeed.functions.columns import seconds_between, timestamp_ntz_literal

# Placeholder endpoints of the feed and of the audit log; deployments pass their own.
FEED_ENDPOINT = "https://feed.example.invalid/api/v1/balances"
AUDIT_ENDPOINT = "https://audit.example.invalid/api/v1/requests"

# Time stamps inside JSON documents keep their microseconds.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

RESPONSE_COLUMNS = [
    "run_id",
    "finished_at",
    "object_key",
    "original_request",
    "end_point",
    "status_code",
    "reason",
    "text",
    "message",
    "ok",
    "elapsed_ms",
]


def at_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(F.col("end_point") == F.lit(endpoint))


def distinct_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Replies with exact repeats dropped, optionally of one endpoint only."""
    df = responses if endpoint is None else at_endpoint(responses, endpoint)
    return df.select(*RESPONSE_COLUMNS).dropDuplicates()


TEXT_COLUMNS = ["original_request", "text", "message"]


def counted_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Replies with exact repeats dropped and without their long texts.

    Counting needs no texts, so a 128-bit digest of them is taken before the
    shuffle that finds the repeats.
    """
    df = responses if endpoint is None else at_endpoint(responses, endpoint)
    parts = [x for c in TEXT_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    short = [c for c in RESPONSE_COLUMNS if c not in TEXT_COLUMNS]
    digest = [F.xxhash64(*parts, F.lit(seed)).alias(f"_digest{seed}") for seed in (1, 2)]
    return df.select(*short, *digest).dropDuplicates()


def rejected_requests(responses: DataFrame, feed_endpoint: str = FEED_ENDPOINT) -> DataFrame:
    """Failed feed deliveries with status, reason, reply body and the payload sent."""
    return (
        distinct_responses(responses, feed_endpoint)
        .filter(~F.col("ok"))
        .select("run_id", "object_key", "finished_at", "status_code", "reason", "text", "original_request")
    )


def delivery_summary(responses: DataFrame, runs: DataFrame, feed_endpoint: str = FEED_ENDPOINT) -> DataFrame:
    """Per run: feed records processed, succeeded and failed, and seconds to the last reply."""
    per_run = (
        counted_responses(responses, feed_endpoint)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("ok")).alias("succeeded"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.max("finished_at").alias("_last"),
        )
    )
    starts = runs.select("run_id", F.col("ts").alias("_start")).dropDuplicates(["run_id"])
    joined = per_run.join(starts, "run_id", "left")
    return joined.select(
        "run_id", "processed", "succeeded", "failed", seconds_between("_last", "_start").alias("run_seconds")
    )


def audit_summary(responses: DataFrame, audit_endpoint: str = AUDIT_ENDPOINT) -> DataFrame:
    """Per run: audit entries sent, stored and not stored."""
    per_run = (
        counted_responses(responses, audit_endpoint)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("audit_entries"), F.count_if(~F.col("ok")).alias("not_stored"))
    )
    return per_run.select(
        "run_id", "audit_entries", (F.col("audit_entries") - F.col("not_stored")).alias("stored"), "not_stored"
    )


def audit_records(
    responses: DataFrame, now: dt.datetime, accepted_only_if_ok: bool = False
) -> DataFrame:
    """One audit entry per reply, stamped with acceptance time and date and fixed service fields.

    Rejected replies are stamped too unless ``accepted_only_if_ok`` is set.
    """
    stamp = timestamp_ntz_literal(now)
    accepted = F.when(F.col("ok"), stamp) if accepted_only_if_ok else stamp
    return responses.select(
        "run_id",
        "object_key",
        "original_request",
        "end_point",
        "status_code",
        "reason",
        "text",
        "message",
        "ok",
        "elapsed_ms",
        accepted.alias("accepted_at"),
        F.lit(now.date()).cast(DateType()).alias("date"),
        F.lit(1).cast(IntegerType()).alias("object_type"),
        F.lit(1).cast(IntegerType()).alias("service_id"),
        F.lit(1).cast(IntegerType()).alias("attempts"),
    )


def append_audit(audit: DataFrame, path: str) -> DataFrame:
    """Appends audit entries to the audit table at ``path``; returns the table."""
    audit.write.mode("append").parquet(path)
    return audit.sparkSession.read.parquet(path)


def delivery_status_breakdown(responses: DataFrame) -> DataFrame:
    """Replies per endpoint, status code and reason, with loans, ok replies and mean latency."""
    return (
        counted_responses(responses)
        .groupBy("end_point", "status_code", "reason")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("object_key").alias("loans"),
            F.count_if(F.col("ok")).alias("ok_responses"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )


def failed_delivery_resend(responses: DataFrame, feed_endpoint: str = FEED_ENDPOINT) -> DataFrame:
    """Loans whose latest feed delivery failed, to send again.

    The latest reply per loan is found with one aggregation: the greatest
    (finished_at, failed) pair, so among replies tied on time a failed one
    wins; its status and reason come along in the same struct.
    """
    distinct = counted_responses(responses, feed_endpoint)
    latest = distinct.groupBy("object_key").agg(
        F.max(
            F.struct(
                F.col("finished_at").alias("at"),
                (~F.col("ok")).alias("failed"),
                F.col("status_code").alias("status_code"),
                F.col("reason").alias("reason"),
            )
        ).alias("_last"),
        F.count_if(~F.col("ok")).alias("failed_attempts"),
    )
    return latest.filter(F.col("_last.failed")).select(
        "object_key",
        F.col("_last.status_code").alias("last_status_code"),
        F.col("_last.reason").alias("last_reason"),
        F.col("_last.at").alias("last_attempt_at"),
        F.col("failed_attempts").cast(LongType()),
    )


def approx_delivery_latency_percentiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per endpoint and day: replies, timed replies and approximate latency percentiles.

    ``percentile_approx`` keeps a mergeable summary per group (partial
    aggregation), with rank error about 1/accuracy.
    """
    pct = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    agg = responses.groupBy("end_point", F.to_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("elapsed_ms").alias("timed"),
        pct.alias("_p"),
    )
    return agg.select(
        "end_point",
        "day",
        "responses",
        "timed",
        F.col("_p")[0].cast(LongType()).alias("p50"),
        F.col("_p")[1].cast(LongType()).alias("p95"),
        F.col("_p")[2].cast(LongType()).alias("p99"),
    )


def undelivered_changes(
    movements: DataFrame, loans: DataFrame, responses: DataFrame, runs: DataFrame, feed_endpoint: str = FEED_ENDPOINT
) -> DataFrame:
    """Loans with movements recorded after the state that the feed last accepted for them.

    An accepted reply shows the ledger as of its run's tick, or as of its own
    end if the run isn't logged. Both sides are reduced to one row per loan or
    to the movements' two columns before they meet.
    """
    ticks = runs.groupBy("run_id").agg(F.max("ts").alias("ts"))
    accepted = at_endpoint(responses, feed_endpoint).filter(F.col("ok")).select("run_id", "object_key", "finished_at")
    seen = accepted.groupBy("run_id", "object_key").agg(F.max("finished_at").alias("finished_at"))
    delivered = (
        seen.join(ticks, "run_id", "left")
        .groupBy(F.col("object_key").alias("loan_id"))
        .agg(F.max(F.coalesce("ts", "finished_at")).alias("delivered_as_of"))
    )
    state = loans.select("loan_id").join(delivered, "loan_id", "left")
    late = movements.select("loan_id", "recorded_at").join(state, "loan_id").filter(
        F.col("delivered_as_of").isNull() | (F.col("recorded_at") > F.col("delivered_as_of"))
    )
    return late.groupBy("loan_id", "delivered_as_of").agg(
        F.count(F.lit(1)).alias("pending_movements"),
        F.min("recorded_at").alias("oldest_pending_at"),
        F.max("recorded_at").alias("latest_pending_at"),
    )


def accepted_state(responses: DataFrame, feed_endpoint: str = FEED_ENDPOINT) -> DataFrame:
    """Per loan, the newest accepted feed document and the number of runs that delivered it.

    Newest is the greatest finished_at, then run_id, then document text.
    """
    ok = at_endpoint(responses, feed_endpoint).filter(F.col("ok"))
    per_key = ok.groupBy("object_key").agg(
        F.max(F.struct("finished_at", "run_id", "original_request")).alias("_latest"),
        F.count_distinct("run_id").alias("accepted_runs"),
    )
    return per_key.select(
        "object_key",
        F.col("_latest.finished_at").alias("delivered_at"),
        F.col("_latest.run_id").alias("run_id"),
        F.col("_latest.original_request").alias("payload"),
        "accepted_runs",
    )


def merge_accepted(responses: DataFrame, last: DataFrame | None = None, feed_endpoint: str = FEED_ENDPOINT) -> DataFrame:
    """The delivered state after more replies: one row per loan and run that delivered it (``last`` is the state before).

    Only a loan's newest row keeps its document. Replies may come in any order and any number of times: a pair of loan and
    run is one row however often it is merged.
    """
    accepted = at_endpoint(responses, feed_endpoint).filter(F.col("ok"))
    rows = accepted.select("object_key", "run_id", F.col("finished_at").alias("delivered_at"), F.col("original_request").alias("payload"))
    rows = rows if last is None else rows.unionByName(last)
    once = rows.groupBy("object_key", "run_id").agg(F.max(F.struct("delivered_at", "payload")).alias("_doc")).select("object_key", "run_id", "_doc.*")
    newest = once.groupBy(F.col("object_key").alias("_key")).agg(F.max(F.struct("delivered_at", "run_id")).alias("_newest"))
    kept = F.when(F.struct("delivered_at", "run_id") == F.col("_newest"), F.col("payload"))
    return once.join(newest, F.col("object_key").eqNullSafe(F.col("_key"))).select("object_key", "run_id", "delivered_at", kept.alias("payload"))


def delivered_documents(merged: DataFrame) -> DataFrame:
    """Per loan, the newest accepted document of a merged state and the number of runs that delivered the loan."""
    per_key = merged.groupBy("object_key").agg(F.max(F.struct("delivered_at", "run_id", "payload")).alias("_latest"), F.count(F.lit(1)).alias("accepted_runs"))
    return per_key.select("object_key", "_latest.*", "accepted_runs")
