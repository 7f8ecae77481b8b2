"""Supervising the polling service from its run log.

Streak counting is a scan in tick order per service. A window per service
would leave as many tasks as services (a handful) and put a busy service in
one task, so the scan is cut into time chunks per service:

1. within each (service, chunk), windows give the local failure count since
   the last success and the time the local streak began;
2. each chunk is summarised (did it see a success, trailing failures, when
   the trailing streak began); a small window over the summaries carries the
   open streak from earlier chunks into each chunk;
3. rows before the chunk's first success add the carried streak.

The summaries have one row per service and chunk, so step 2 is tiny; steps 1
and 3 run with one partition per (service, chunk).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loanfeed.functions.columns import seconds_between

SUCCESS = "success"
FAILURE = "failure"
EXCEPTION = "exception"
# The feed works from 06:00 until just before 23:01; outside that it sleeps.
DEFAULT_WAKE = dt.time(6, 0)
DEFAULT_SLEEP = dt.time(23, 1)
DEFAULT_CHUNK_SECONDS = 86_400
# Alerts fire on the first nine failures of a streak and on every twentieth.
ALERT_FIRST = 10
ALERT_EVERY = 20


def _minutes(t: dt.time) -> int:
    return t.hour * 60 + t.minute


def is_active(ts: Column, wake: dt.time = DEFAULT_WAKE, sleep: dt.time = DEFAULT_SLEEP) -> Column:
    """True when the time of day, to the minute, is in ``[wake, sleep)``; never wraps midnight."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    return (minute >= F.lit(_minutes(wake))) & (minute < F.lit(_minutes(sleep)))


def is_active_at(now: dt.datetime, wake: dt.time = DEFAULT_WAKE, sleep: dt.time = DEFAULT_SLEEP) -> bool:
    """The same for a time on the driver."""
    return _minutes(wake) <= _minutes(now.time()) < _minutes(sleep)


def active_hour_ticks(runs: DataFrame, wake: dt.time = DEFAULT_WAKE, sleep: dt.time = DEFAULT_SLEEP) -> DataFrame:
    return runs.select("run_id", "service_id", "ts", is_active(F.col("ts"), wake, sleep).alias("active"))


def run_outcome_daily(runs: DataFrame) -> DataFrame:
    """Per service and day: ticks, successes, failures, exceptions, first and last tick."""
    o = F.col("outcome")
    return runs.groupBy("service_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(o == F.lit(SUCCESS)).alias("successes"),
        F.count_if(o == F.lit(FAILURE)).alias("failures"),
        F.count_if(o == F.lit(EXCEPTION)).alias("exceptions"),
        F.min("ts").alias("first_tick"),
        F.max("ts").alias("last_tick"),
    )


def _chunk(ts: Column, chunk_seconds: int) -> Column:
    """Time chunk of a tick, from its wall-clock fields (no time zone involved).

    ``chunk_seconds`` divides a day or is a whole number of days, so chunks
    are contiguous ranges of ticks in time order.
    """
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast(LongType())
    if chunk_seconds % 86_400 == 0:
        return F.floor(day / F.lit(chunk_seconds // 86_400)).cast(LongType())
    if 86_400 % chunk_seconds != 0:
        raise ValueError("chunk_seconds must divide a day or be a whole number of days")
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return (day * F.lit(86_400 // chunk_seconds) + F.floor(second_of_day / F.lit(chunk_seconds))).cast(LongType())


def _tick_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("run_id").asc()]


def streak_carry(summaries: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Open streak carried into each (service, chunk) from the chunks before it.

    ``summaries`` has service_id, _chunk, _has_success, _tail_failures and
    _tail_start. ``initial`` (service_id, failure_count, streak_started_at)
    is a streak already open before the first chunk, as kept by a stream.
    """
    if initial is not None:
        seed = initial.select(
            "service_id",
            F.lit(-(2**62)).cast(LongType()).alias("_chunk"),
            F.lit(True).alias("_has_success"),
            F.col("failure_count").cast(LongType()).alias("_tail_failures"),
            F.when(F.col("failure_count") > 0, F.col("streak_started_at")).alias("_tail_start"),
        )
        summaries = summaries.unionByName(seed)
    order = Window.partitionBy("service_id").orderBy("_chunk")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = summaries.withColumn(
        "_seg", F.coalesce(F.max(F.when(F.col("_has_success"), F.col("_chunk"))).over(upto), F.lit(-(2**63)))
    )
    in_seg = Window.partitionBy("service_id", "_seg").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seg = seg.withColumns(
        {
            "_seg_failures": F.sum("_tail_failures").over(in_seg),
            "_seg_start": F.min("_tail_start").over(in_seg),
        }
    )
    return seg.select(
        "service_id",
        "_chunk",
        F.coalesce(F.lag("_seg_failures", 1).over(order), F.lit(0)).cast(LongType()).alias("_carry_failures"),
        F.lag("_seg_start", 1).over(order).alias("_carry_start"),
    )


def failure_streaks(
    runs: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, initial: DataFrame | None = None
) -> DataFrame:
    """Per tick: consecutive failures so far in its service and when the streak began.

    Ticks are ordered by ts then run_id. A failure adds one, a success resets
    to zero, any other outcome leaves the count unchanged.
    """
    fail = F.col("outcome") == F.lit(FAILURE)
    succ = F.col("outcome") == F.lit(SUCCESS)
    base = runs.select("run_id", "service_id", "ts", "outcome").withColumn("_chunk", _chunk(F.col("ts"), chunk_seconds))
    in_chunk = Window.partitionBy("service_id", "_chunk").orderBy(*_tick_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = base.withColumn("_succ_seen", F.count_if(succ).over(in_chunk))
    in_local = Window.partitionBy("service_id", "_chunk", "_succ_seen").orderBy(*_tick_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = local.withColumns(
        {
            "_local_failures": F.count_if(fail).over(in_local),
            "_local_start": F.min(F.when(fail, F.col("ts"))).over(in_local),
        }
    )
    last = F.struct("ts", "run_id")
    summaries = local.groupBy("service_id", "_chunk").agg(
        (F.max("_succ_seen") > 0).alias("_has_success"),
        F.max_by("_local_failures", last).alias("_tail_failures"),
        F.max_by("_local_start", last).alias("_tail_start"),
    )
    carry = streak_carry(summaries, initial)
    joined = local.join(carry, ["service_id", "_chunk"], "left")
    before_success = F.col("_succ_seen") == 0
    count = F.when(before_success, F.col("_carry_failures") + F.col("_local_failures")).otherwise(
        F.col("_local_failures")
    )
    start = F.when(
        before_success & (F.col("_carry_failures") > 0), F.col("_carry_start")
    ).otherwise(F.col("_local_start"))
    return joined.select(
        "run_id",
        "service_id",
        "ts",
        "outcome",
        count.cast(LongType()).alias("failure_count"),
        F.when(count > 0, start).alias("streak_started_at"),
    )


def failure_alerts(streaks: DataFrame, first: int = ALERT_FIRST, every: int = ALERT_EVERY) -> DataFrame:
    """Failing ticks that raise an alert: counts below ``first`` and multiples of ``every``.

    Alerts at multiples of ``every`` above ``first`` carry the seconds since
    the streak began.
    """
    n = F.col("failure_count")
    periodic = (n % F.lit(every)) == 0
    alert = (F.col("outcome") == F.lit(FAILURE)) & ((n < F.lit(first)) | periodic)
    return streaks.filter(alert).select(
        "run_id",
        "service_id",
        "ts",
        "failure_count",
        F.when((n > F.lit(first)) & periodic, seconds_between("ts", "streak_started_at")).alias("elapsed_seconds"),
    )


def quiet_period_starts(
    runs: DataFrame,
    wake: dt.time = DEFAULT_WAKE,
    sleep: dt.time = DEFAULT_SLEEP,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Inactive ticks whose previous tick of the service was active, or that are its first tick.

    The previous tick is found within the time chunk, and for a chunk's first
    tick from the last tick of the service's previous non-empty chunk.
    """
    base = runs.select(
        "run_id",
        "service_id",
        "ts",
        is_active(F.col("ts"), wake, sleep).alias("_active"),
        _chunk(F.col("ts"), chunk_seconds).alias("_chunk"),
    )
    in_chunk = Window.partitionBy("service_id", "_chunk").orderBy(*_tick_order())
    local = base.withColumn("_prev", F.lag("_active", 1).over(in_chunk))
    last = local.groupBy("service_id", "_chunk").agg(F.max_by("_active", F.struct("ts", "run_id")).alias("_last"))
    prev_chunk = last.select(
        "service_id",
        "_chunk",
        F.lag("_last", 1).over(Window.partitionBy("service_id").orderBy("_chunk")).alias("_prev_chunk_last"),
    )
    joined = local.join(prev_chunk, ["service_id", "_chunk"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_prev_chunk_last"))
    starts = (~F.col("_active")) & (previous.isNull() | previous)
    return joined.filter(starts).select("run_id", "service_id", "ts")
