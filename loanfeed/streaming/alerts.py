"""Failure alerts raised continuously from a stream of service ticks, in whatever order they arrive.

Ticks are stored by day. A micro-batch names, for each service, the first day
it touches; the streaks of the service are then counted anew from that day on,
seeded with the streak that was open at the end of the day before. With ticks
that arrive in order that is the current day only; a late tick reaches back as
far as it must. Each day of a service belongs to the batch that last counted
it, and only that batch's alerts of the day stand. Everything is written under
the batch's id, so a replayed batch rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from loanfeed.operators.monitoring import DEFAULT_CHUNK_SECONDS, failure_alerts, failure_streaks
from loanfeed.session import child_folders
from loanfeed.sources.schemas import SCHEMAS
from loanfeed.streaming.activity import SNAPSHOT_EVERY, StreamRun
from loanfeed.streaming.sink import UpdateLog

DAY_KEYS = ["service_id", "day"]


def _day_log(out: str) -> UpdateLog:
    """Per service and day, the streak open at the day's end and the batch that counted it."""
    return UpdateLog(f"{out}/days", DAY_KEYS, SNAPSHOT_EVERY)


def _ticks_from(spark: SparkSession, path: str, first_day: str, batch_id: int) -> DataFrame:
    days = [d for d in child_folders(spark, path, "day=") if d >= f"day={first_day}"]
    schema = StructType([*SCHEMAS["service_runs"], StructField("day", DateType()), StructField("batch_id", LongType())])
    stored = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{d}" for d in days])
    return stored.filter(F.col("batch_id") <= batch_id)


def start_failure_alerts(
    runs: DataFrame,
    out_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> StreamRun:
    out = out_path.rstrip("/")
    ticks_path = f"{out}/ticks"
    log = _day_log(out)
    columns = SCHEMAS["service_runs"].fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ticks = batch.select(*columns, F.to_date("ts").alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
        ticks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(ticks_path)
        touched = ticks.groupBy("service_id").agg(F.min("day").alias("from_day"))
        first_day = touched.agg(F.min("from_day")).first()[0]
        if first_day is None:
            return
        again = _ticks_from(spark, ticks_path, first_day.isoformat(), batch_id).join(touched, "service_id").filter("day >= from_day")
        seed = None
        if child_folders(spark, log.path, "batch_id="):
            before = log.latest(spark, DAY_KEYS, upto=batch_id - 1) if batch_id else None
            if before is not None:
                open_streak = F.max_by(F.struct("failure_count", "streak_started_at"), "day").alias("s")
                earlier = before.join(touched, "service_id").filter("day < from_day")
                seed = earlier.groupBy("service_id").agg(open_streak).select("service_id", "s.*")
        streaks = failure_streaks(again.select(*columns), chunk_seconds, initial=seed).persist()
        try:
            failure_alerts(streaks).write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
            ends = streaks.groupBy("service_id", F.to_date("ts").alias("day")).agg(
                F.max_by(F.struct("failure_count", "streak_started_at"), F.struct("ts", "run_id")).alias("s")
            )
            log.writer()(ends.select(*DAY_KEYS, "s.*"), batch_id)
        finally:
            streaks.unpersist()

    q = (
        runs.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return StreamRun([q], out)


def alerts_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Every alert that stands: those of the batch that last counted their service's day."""
    out = out_path.rstrip("/")
    owners = _day_log(out).latest(spark, DAY_KEYS, with_batch_id=True).select(*DAY_KEYS, "batch_id")
    raised = spark.read.parquet(f"{out}/alerts").withColumn("day", F.to_date("ts")).withColumn("batch_id", F.col("batch_id").cast("long"))
    return raised.join(owners, [*DAY_KEYS, "batch_id"]).select("run_id", "service_id", "ts", "failure_count", "elapsed_seconds")
