"""Delivering balance records: JSON payloads, HTTP posts from executors, replies and audit.

Records are turned into keyed JSON documents on the JVM (``to_json``), then
posted from executors with ``mapInPandas``: the number of partitions bounds
how many requests are in flight. Replies are classified into the delivery-log
schema and written once; the audit entries, summaries and the cursor move are
all derived from that stored copy, so a re-run of a lazy plan never posts a
record twice within a run. Every request carries an idempotency key made of
the run id and the record key, for receivers that deduplicate retries.
"""

from __future__ import annotations

import datetime as dt
import socket
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loanfeed.operators.delivery import AUDIT_ENDPOINT, FEED_ENDPOINT, JSON_TIMES, RESPONSE_COLUMNS, audit_records
from loanfeed.plans.report import RECORD_COLUMNS, RECORD_KEY

# The posting loop, outcome type and HTTP transport run on executors; they are
# shipped by value so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIMEOUT = 30.0
DEFAULT_CONCURRENCY = 10
TIMEOUT_STATUS, TIMEOUT_REASON = 504, "Timeout Error"
EXCEPTION_STATUS, EXCEPTION_REASON = 500, "Task Exception"


def to_payloads(records: DataFrame, key: str = RECORD_KEY, columns: list[str] | None = None) -> DataFrame:
    """One JSON document per record with its key; null members are kept as JSON null."""
    cols = columns or [c for c in RECORD_COLUMNS if c in records.columns]
    return records.select(
        F.col(key).cast(StringType()).alias("key"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("payload"),
    )


@dataclass
class Outcome:
    """What one request produced: a reply, a timeout or another failure."""

    status: int | None = None
    reason: str | None = None
    body: str | None = None
    elapsed_ms: int | None = None
    error_kind: str | None = None  # None, "timeout" or "exception"
    error_text: str | None = None


class HttpTransport:
    """Posts JSON with the standard library; picklable so executors can use it."""

    def __init__(self, headers: dict[str, str] | None = None):
        self.headers = {"Content-Type": "application/json", **(headers or {})}

    def __call__(self, endpoint: str, key: str, payload: str, timeout: float, idempotency_key: str) -> Outcome:
        request = urllib.request.Request(
            endpoint,
            data=payload.encode("utf-8"),
            headers={**self.headers, "Idempotency-Key": idempotency_key},
            method="POST",
        )
        started = time.monotonic()
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                body = reply.read().decode("utf-8", "replace")
                return Outcome(reply.status, reply.reason, body, int((time.monotonic() - started) * 1000))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else ""
            return Outcome(err.code, str(err.reason), body, int((time.monotonic() - started) * 1000))
        except (socket.timeout, TimeoutError) as err:
            return Outcome(error_kind="timeout", error_text=str(err))
        except urllib.error.URLError as err:
            kind = "timeout" if isinstance(err.reason, (socket.timeout, TimeoutError)) else "exception"
            return Outcome(error_kind=kind, error_text=str(err))
        except Exception as err:  # any other failure of one request never stops the batch
            return Outcome(error_kind="exception", error_text=str(err))


ATTEMPT_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("payload", StringType()),
        StructField("run_id", LongType()),
        StructField("end_point", StringType()),
        StructField("http_status", IntegerType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
        StructField("error_kind", StringType()),
        StructField("error_text", StringType()),
        StructField("elapsed_ms", LongType()),
        StructField("finished_at", TimestampNTZType()),
    ]
)


def post_records(
    payloads: DataFrame,
    endpoint: str,
    transport,
    run_id: int,
    timeout: float = DEFAULT_TIMEOUT,
    concurrency: int = DEFAULT_CONCURRENCY,
    threads_per_task: int = 1,
) -> DataFrame:
    """Raw outcome of posting every payload once; no retry, one failure never stops the others.

    ``concurrency`` partitions each post their rows (``threads_per_task``
    requests at a time), so at most ``concurrency * threads_per_task``
    requests are in flight.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(row) -> dict:
            key, payload = row
            outcome = transport(endpoint, key, payload, timeout, f"{run_id}:{key}")
            return {
                "key": key,
                "payload": payload,
                "run_id": run_id,
                "end_point": endpoint,
                "http_status": outcome.status,
                "reason": outcome.reason,
                "body": outcome.body,
                "error_kind": outcome.error_kind,
                "error_text": outcome.error_text,
                "elapsed_ms": outcome.elapsed_ms,
                "finished_at": dt.datetime.now(),
            }

        with ThreadPoolExecutor(max_workers=max(1, threads_per_task)) as pool:
            for batch in batches:
                rows = list(pool.map(one, zip(batch["key"], batch["payload"])))
                out = pd.DataFrame(rows, columns=[f.name for f in ATTEMPT_SCHEMA.fields])
                yield out.astype({"http_status": "Int32", "elapsed_ms": "Int64", "run_id": "int64"})

    return payloads.repartition(concurrency).mapInPandas(send, ATTEMPT_SCHEMA)


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Delivery-log rows from raw outcomes.

    A reply keeps its status, ok when below 400; a timeout becomes 504
    "Timeout Error" and any other failure 500 "Task Exception", both not ok
    and without elapsed time.
    """
    kind = F.col("error_kind")
    status = (
        F.when(kind == F.lit("timeout"), F.lit(TIMEOUT_STATUS))
        .when(kind == F.lit("exception"), F.lit(EXCEPTION_STATUS))
        .otherwise(F.col("http_status"))
    )
    reason = (
        F.when(kind == F.lit("timeout"), F.lit(TIMEOUT_REASON))
        .when(kind == F.lit("exception"), F.lit(EXCEPTION_REASON))
        .otherwise(F.col("reason"))
    )
    ok = F.when(kind.isNotNull(), F.lit(False)).otherwise(F.coalesce(F.col("http_status") < 400, F.lit(False)))
    return attempts.select(
        "run_id",
        "finished_at",
        F.col("key").cast(LongType()).alias("object_key"),
        F.col("payload").alias("original_request"),
        "end_point",
        status.cast(IntegerType()).alias("status_code"),
        reason.alias("reason"),
        F.coalesce(F.col("body"), F.col("error_text"), F.lit("")).alias("text"),
        F.coalesce(F.col("error_text"), F.col("reason"), F.lit("")).alias("message"),
        ok.cast(BooleanType()).alias("ok"),
        F.when(kind.isNull(), F.col("elapsed_ms")).alias("elapsed_ms"),
    )


def audit_payloads(responses: DataFrame, now: dt.datetime) -> DataFrame:
    """One audit document per reply, keyed by the loan."""
    audit = audit_records(responses, now)
    return audit.select(
        F.col("object_key").cast(StringType()).alias("key"),
        F.to_json(F.struct(*audit.columns), {"ignoreNullFields": "false", **JSON_TIMES}).alias("payload"),
    )


@dataclass
class DeliveryResult:
    run_id: int
    responses_path: str
    audit_path: str | None
    responses: DataFrame
    audit_responses: DataFrame | None


def deliver(
    spark: SparkSession,
    payloads: DataFrame,
    run_id: int,
    out_path: str,
    transport,
    feed_endpoint: str = FEED_ENDPOINT,
    audit_endpoint: str | None = AUDIT_ENDPOINT,
    timeout: float = DEFAULT_TIMEOUT,
    concurrency: int = DEFAULT_CONCURRENCY,
    now: dt.datetime | None = None,
) -> DeliveryResult:
    """Posts the payloads, stores the replies, then audits every reply.

    Replies are written to ``<out_path>/responses/run_id=<id>`` (overwritten
    if the same run is delivered again) and read back; the audit posts are
    made from that stored copy and written beside it. Audit failures are
    counted in the audit replies and never fail the run.
    """
    resp_path = f"{out_path.rstrip('/')}/responses/run_id={run_id}"
    attempts = post_records(payloads, feed_endpoint, transport, run_id, timeout, concurrency)
    classify_responses(attempts).drop("run_id").write.mode("overwrite").parquet(resp_path)
    stored = spark.read.parquet(resp_path).withColumn("run_id", F.lit(run_id).cast(LongType()))
    stored = stored.select(*RESPONSE_COLUMNS)
    if audit_endpoint is None:
        return DeliveryResult(run_id, resp_path, None, stored, None)
    audit_path = f"{out_path.rstrip('/')}/audit_responses/run_id={run_id}"
    audit_attempts = post_records(
        audit_payloads(stored, now or dt.datetime.now()), audit_endpoint, transport, run_id, timeout, concurrency
    )
    classify_responses(audit_attempts).drop("run_id").write.mode("overwrite").parquet(audit_path)
    audit_stored = spark.read.parquet(audit_path).withColumn("run_id", F.lit(run_id).cast(LongType()))
    return DeliveryResult(run_id, resp_path, audit_path, stored, audit_stored.select(*RESPONSE_COLUMNS))


def write_payloads(payloads: DataFrame, path: str) -> str:
    """Writes the keyed documents as JSON lines for delivery; returns the folder."""
    payloads.write.mode("overwrite").json(path)
    return path
