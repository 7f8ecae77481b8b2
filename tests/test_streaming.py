"""Streams fed in several files and restarted midway end with the batch result."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanfeed import jobs
from loanfeed.sources.ledger import Ledger
from loanfeed.sources.schemas import SCHEMAS
from loanfeed.streaming import activity, alerts
from loanfeed.streaming.sink import file_stream
from tests.builders import frame
from tests.conftest import data_dir


def _split(df, folder, parts, order_col):
    """Writes ``df`` as ``parts`` files numbered in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p:03d}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, scratch, table, parts, order_col, extra=None):
    led = Ledger(spark, data_dir("sf0.01"))
    df = led.table(table)
    if extra is not None:
        df = df.unionByName(extra(df))
    staged = os.path.join(scratch, "staged")
    _split(df, staged, parts, order_col)
    return df, staged


def _feed(spark, staged, inbox, names):
    # Each staged part is copied into the watched folder, as an upstream writer would add files.
    for n in names:
        spark.read.parquet(os.path.join(staged, n)).coalesce(1).write.parquet(os.path.join(inbox, n))


def _stream(spark, inbox, table):
    return file_stream(spark, inbox, "part*/*.parquet", SCHEMAS[table], max_files_per_trigger=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_movement_activity_survives_restart(spark, scratch):
    df, staged = _stage(spark, scratch, "movements", 4, "recorded_at")
    inbox, out, cp = (os.path.join(scratch, d) for d in ("inbox", "out", "cp"))
    _feed(spark, staged, inbox, ["part001", "part002"])
    activity.start_movement_activity(_stream(spark, inbox, "movements"), out, cp).await_all()
    _feed(spark, staged, inbox, ["part003", "part004"])
    activity.start_movement_activity(_stream(spark, inbox, "movements"), out, cp).await_all()
    activity.start_movement_activity(_stream(spark, inbox, "movements"), out, cp).await_all()
    expected = df.groupBy("op_date").agg(
        F.count(F.lit(1)).alias("movements"), F.count_distinct("loan_id").alias("loans"), F.max("movement_id").alias("m")
    )
    assert _rows(activity.movement_activity_table(spark, out)) == _rows(expected)


def test_delivery_summary_counts_repeats_once_across_batches(spark, scratch):
    # Repeat a slice of replies so copies land in different files.
    df, staged = _stage(spark, scratch, "delivery_responses", 3, "finished_at", extra=lambda d: d.limit(50))
    inbox, out, cp = (os.path.join(scratch, d) for d in ("inbox", "out", "cp"))
    _feed(spark, staged, inbox, ["part001"])
    activity.start_delivery_summary(_stream(spark, inbox, "delivery_responses"), out, cp).await_all()
    _feed(spark, staged, inbox, ["part002", "part003"])
    activity.start_delivery_summary(_stream(spark, inbox, "delivery_responses"), out, cp).await_all()
    feed = df.filter(F.col("end_point") == "https://feed.example.invalid/api/v1/balances").dropDuplicates()
    batch = feed.groupBy("run_id").agg(
        F.count(F.lit(1)), F.count_if(F.col("ok")), F.count_if(~F.col("ok")), F.max("finished_at")
    )
    assert _rows(activity.delivery_summary_table(spark, out)) == _rows(batch)


def test_failure_alerts_stream_equals_batch(spark, scratch):
    df, staged = _stage(spark, scratch, "service_runs", 5, "ts")
    inbox, out, cp = (os.path.join(scratch, d) for d in ("inbox", "out", "cp"))
    _feed(spark, staged, inbox, ["part001", "part002"])
    alerts.start_failure_alerts(_stream(spark, inbox, "service_runs"), out, cp).await_all()
    _feed(spark, staged, inbox, ["part003", "part004", "part005"])
    alerts.start_failure_alerts(_stream(spark, inbox, "service_runs"), out, cp).await_all()
    batch = jobs.failure_alerts(spark, data_dir("sf0.01"))
    assert _rows(alerts.alerts_table(spark, out)) == _rows(batch)


def test_failure_alerts_do_not_depend_on_how_ticks_arrive(spark, scratch):
    # Ticks are dealt to files at random, so later files hold earlier ticks; the stream restarts for each.
    ticks = Ledger(spark, data_dir("sf0.001")).service_runs.withColumn("file", F.pmod(F.xxhash64("run_id"), F.lit(4)))
    inbox, out, cp = (os.path.join(scratch, d) for d in ("inbox", "out", "cp"))
    for k in range(4):
        ticks.filter(F.col("file") == k).drop("file").coalesce(1).write.parquet(os.path.join(inbox, f"part{k}"))
        alerts.start_failure_alerts(_stream(spark, inbox, "service_runs"), out, cp).await_all()
    assert _rows(alerts.alerts_table(spark, out)) == _rows(jobs.failure_alerts(spark, data_dir("sf0.001")))


def test_replies_a_few_microseconds_apart_both_count(spark, scratch):
    # A made-up reply, stored twice, and another 100 microseconds later.
    at = dt.datetime(2026, 6, 1, 8, 0, 0, 100)
    row = dict(run_id=1, finished_at=at, object_key=5, original_request="{}", end_point=activity.FEED_ENDPOINT, status_code=200,
               reason="OK", text="", message="", ok=True, elapsed_ms=1)
    rows = [row, row, row | {"finished_at": at + dt.timedelta(microseconds=100)}]
    inbox, out, cp = (os.path.join(scratch, d) for d in ("inbox", "out", "cp"))
    frame(spark, "delivery_responses", rows).coalesce(1).write.parquet(os.path.join(inbox, "part1"))
    activity.start_delivery_summary(_stream(spark, inbox, "delivery_responses"), out, cp).await_all()
    assert [r["processed"] for r in activity.delivery_summary_table(spark, out).collect()] == [2]


def test_update_log_snapshots_give_the_same_table(spark, scratch):
    from loanfeed.streaming.sink import UpdateLog

    # Made-up counter updates: each batch changes a random set of keys (batch 4 changes none).
    rnd = random.Random(3)
    plain = UpdateLog(os.path.join(scratch, "plain"))
    snapped = UpdateLog(os.path.join(scratch, "snapped"), ["k"], compact_every=3)
    newest = {}
    for b in range(11):
        rows = [] if b == 4 else [(k, b * 100 + k) for k in range(6) if rnd.random() < 0.5]
        newest.update({k: v for k, v in rows})
        df = spark.createDataFrame(rows, "k INT, v BIGINT")
        plain.writer()(df, b)
        snapped.writer()(df, b)
        if b == 5:
            snapped.writer()(df, b)  # a replayed batch rewrites its own snapshot
    snaps = sorted(os.listdir(os.path.join(snapped.path, "_snapshots")))
    assert snaps == ["snapshot=2", "snapshot=5", "snapshot=8"]
    got = sorted(map(tuple, snapped.latest(spark, ["k"]).collect()))
    assert got == sorted(map(tuple, plain.latest(spark, ["k"]).collect()))
    assert got == sorted(newest.items())
