"""Running counters kept by Structured Streaming: movement activity and delivery progress.

Both are aggregations without a watermark: late rows (a movement recorded
days after its operation date, a reply arriving after its run ended) still
update their group, and nothing is dropped. State lives in the checkpoint,
so a restart resumes without losing or double counting rows; changed groups
are written per micro-batch by an ``UpdateLog``.

Exact distinct counts are not available as a streaming aggregate, so
distinct loans per date come from a second query that first drops repeated
(op_date, loan_id) pairs and then counts them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanfeed.operators.delivery import FEED_ENDPOINT, JSON_TIMES, RESPONSE_COLUMNS
from loanfeed.streaming.sink import UpdateLog

# Batches between snapshots of a counter table (see ``UpdateLog``).
SNAPSHOT_EVERY = 100


def movement_counts(movements: DataFrame) -> DataFrame:
    return movements.groupBy("op_date").agg(
        F.count(F.lit(1)).alias("movements"), F.max("movement_id").alias("max_movement_id")
    )


def movement_loans(movements: DataFrame) -> DataFrame:
    return movements.dropDuplicates(["op_date", "loan_id"]).groupBy("op_date").agg(F.count(F.lit(1)).alias("loans"))


@dataclass
class StreamRun:
    queries: list[StreamingQuery]
    out_path: str

    def await_all(self, timeout: float | None = None) -> None:
        for q in self.queries:
            q.awaitTermination(timeout)
            if q.exception() is not None:
                raise q.exception()


def _start(df: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(log.writer())
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return (writer.queryName(name) if name else writer).start()


def start_movement_activity(
    movements: DataFrame, out_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamRun:
    """Starts the two queries keeping per-date movement counts and distinct loans."""
    trigger = trigger or {"availableNow": True}
    out, cp = out_path.rstrip("/"), checkpoint_path.rstrip("/")
    counts = UpdateLog(f"{out}/counts", ["op_date"], SNAPSHOT_EVERY)
    loans = UpdateLog(f"{out}/loans", ["op_date"], SNAPSHOT_EVERY)
    q1 = _start(movement_counts(movements), counts, f"{cp}/counts", trigger, None)
    q2 = _start(movement_loans(movements), loans, f"{cp}/loans", trigger, None)
    return StreamRun([q1, q2], out)


def movement_activity_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The current per-date table built from both queries' updates."""
    out = out_path.rstrip("/")
    counts = UpdateLog(f"{out}/counts").latest(spark, ["op_date"])
    loans = UpdateLog(f"{out}/loans").latest(spark, ["op_date"])
    return counts.join(loans, "op_date").select("op_date", "movements", "loans", "max_movement_id")


def delivery_progress(responses: DataFrame, feed_endpoint: str = FEED_ENDPOINT) -> DataFrame:
    """Per run counts over feed replies, each distinct reply counted once.

    Repeats are recognised by a SHA-256 of the whole reply, so the
    deduplication state holds 32 bytes per reply rather than the reply.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*RESPONSE_COLUMNS), JSON_TIMES), 256)
    feed = responses.filter(F.col("end_point") == F.lit(feed_endpoint)).withColumn("_row", fingerprint)
    return (
        feed.dropDuplicates(["run_id", "_row"])
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("ok")).alias("succeeded"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )


def start_delivery_summary(
    responses: DataFrame,
    out_path: str,
    checkpoint_path: str,
    feed_endpoint: str = FEED_ENDPOINT,
    trigger: dict | None = None,
) -> StreamRun:
    trigger = trigger or {"availableNow": True}
    log = UpdateLog(out_path, ["run_id"], SNAPSHOT_EVERY)
    q = _start(delivery_progress(responses, feed_endpoint), log, checkpoint_path, trigger, None)
    return StreamRun([q], out_path)


def delivery_summary_table(spark: SparkSession, out_path: str) -> DataFrame:
    return UpdateLog(out_path).latest(spark, ["run_id"]).select(
        "run_id", "processed", "succeeded", "failed", "last_finished_at"
    )
