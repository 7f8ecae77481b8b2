"""Replay of the feed's polls over the movement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanfeed.functions.columns import seconds_between
from loanfeed.functions.scan import starts_up_to
from loanfeed.operators.monitoring import SUCCESS, is_active


def movement_pickup(movements: DataFrame, runs: DataFrame, service_id: int = 1) -> DataFrame:
    """Per movement, the poll that picked it up and the seconds it waited; null if no poll did.

    A poll sees the movements of its date recorded by then, and takes those above a cursor that it then raises to the
    greatest id it saw. So a movement is taken by the first poll that sees it, or never, if the cursor had passed it by then.

    1. A day's polls form one sorted row, in which each movement finds its first poll by binary search.
    2. The greatest new id of each poll gives the cursor: a running maximum within the day, raised by the days before.
    3. Each movement is held against the cursor that its poll found.

    The poll log has one row per day when it meets the movements, so the movements needn't be sorted or shuffled for it.
    """
    ticks = runs.filter((F.col("service_id") == F.lit(service_id)) & (F.col("outcome") == F.lit(SUCCESS)) & is_active(F.col("ts")))
    days = ticks.groupBy(F.to_date("ts").alias("op_date")).agg(F.array_sort(F.collect_list(F.struct("ts", "run_id"))).alias("_polls")).withColumn(
        "_times", F.col("_polls.ts")
    )
    earlier = starts_up_to(F.col("_times"), F.col("recorded_at") - F.expr("INTERVAL '0.000001' SECOND"))
    placed = movements.select("movement_id", "loan_id", "op_date", "recorded_at").join(days, "op_date", "left")
    seen = placed.withColumn("_nth", earlier + 1).withColumn("_poll", F.try_element_at("_polls", F.col("_nth"))).drop("_polls", "_times")
    newest = seen.filter(F.col("_poll").isNotNull()).groupBy("op_date", "_nth").agg(F.max("movement_id").alias("_newest"))
    by_day = newest.groupBy("op_date").agg(F.max("_newest").alias("_newest"))
    past_days = by_day.select("op_date", F.max("_newest").over(Window.orderBy("op_date").rowsBetween(Window.unboundedPreceding, -1)).alias("_from_days"))
    past_polls = F.max("_newest").over(Window.partitionBy("op_date").orderBy("_nth").rowsBetween(Window.unboundedPreceding, -1))
    cursors = newest.withColumn("_from_polls", past_polls).join(past_days, "op_date").select(
        "op_date", "_nth", F.coalesce(F.greatest("_from_polls", "_from_days"), F.lit(0)).alias("_cursor")
    )
    taken = F.when(F.col("movement_id") > F.col("_cursor"), F.col("_poll"))
    judged = seen.join(cursors, ["op_date", "_nth"], "left").withColumn("_taken", taken)
    return judged.select(
        "movement_id",
        "loan_id",
        "op_date",
        F.col("_taken.run_id").alias("run_id"),
        F.col("_taken.ts").alias("picked_up_at"),
        seconds_between("_taken.ts", "recorded_at").alias("wait_seconds"),
    )
