"""The movement log: the feed's change scope, daily activity and per-loan statements."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from loanfeed.functions.columns import as_date, days_between, from_cents, norm_code, to_cents
from loanfeed.functions.scan import starts_up_to
from loanfeed.sources.schemas import TOTAL

RUNNING = DecimalType(20, 2)


def late_posted_movements(movements: DataFrame) -> DataFrame:
    """Movements recorded on a later calendar day than their operation date."""
    recorded_day = F.to_date(F.col("recorded_at"))
    return movements.filter(F.col("op_date") < recorded_day).select(
        "movement_id",
        "loan_id",
        "op_date",
        "recorded_at",
        days_between(recorded_day, F.col("op_date")).alias("days_late"),
    )


def nature_sign(nature: Column) -> Column:
    """+1 for a charge (C), -1 for a credit (A), 0 for anything else."""
    n = norm_code(nature)
    return F.when(n == F.lit("C"), F.lit(1)).when(n == F.lit("A"), F.lit(-1)).otherwise(F.lit(0))


def movement_activity_daily(movements: DataFrame) -> DataFrame:
    """Per operation date: movements, loans, id range, late-recorded rows, charged and credited."""
    n = norm_code(F.col("nature"))
    return movements.groupBy("op_date").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_distinct("loan_id").alias("loans"),
        F.min("movement_id").alias("min_movement_id"),
        F.max("movement_id").alias("max_movement_id"),
        F.count_if(F.to_date(F.col("recorded_at")) > F.col("op_date")).alias("late_rows"),
        F.coalesce(F.sum(F.when(n == F.lit("C"), F.col("amount"))), F.lit(0)).cast(TOTAL).alias("amount_charged"),
        F.coalesce(F.sum(F.when(n == F.lit("A"), F.col("amount"))), F.lit(0)).cast(TOTAL).alias("amount_credited"),
    )


def approx_changed_loans_per_day(movements: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per operation date: exact movements and a HyperLogLog++ estimate of distinct loans."""
    return movements.groupBy("op_date").agg(
        F.count(F.lit(1)).alias("movements"),
        F.approx_count_distinct("loan_id", rsd).cast(LongType()).alias("distinct_loans"),
    )


def poll_window(
    movements: DataFrame,
    as_of: dt.date,
    cursor: int = 0,
    high_water: int | None = None,
    same_day_only: bool = True,
) -> DataFrame:
    """Movements with ``cursor < movement_id <= high_water``, of the business date only by default.

    Without a high-water mark every movement above the cursor is in the
    window. With ``same_day_only`` a movement recorded after its operation
    date has passed is never seen, as a same-day poll behaves; turn it off to
    pick up late postings. Filters are on bare columns so they reach the scan
    (and prune partitions when the log is partitioned by ``op_date``).
    """
    cond = F.col("movement_id") > F.lit(cursor)
    if same_day_only:
        cond = cond & (F.col("op_date") == as_date(as_of))
    if high_water is not None:
        cond = cond & (F.col("movement_id") <= F.lit(high_water))
    return movements.filter(cond)


def changed_loans(
    movements: DataFrame,
    as_of: dt.date,
    cursor: int = 0,
    high_water: int | None = None,
    same_day_only: bool = True,
) -> DataFrame:
    """Distinct loans with a movement in the poll window, whatever their status."""
    return (
        poll_window(movements, as_of, cursor, high_water, same_day_only)
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("movements"), F.max("movement_id").alias("last_movement_id"))
    )


def movement_high_water(movements: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the greatest movement id of the business date (null if none) and its movements."""
    d = as_date(as_of)
    return movements.filter(F.col("op_date") == d).agg(
        d.alias("business_date"),
        F.max("movement_id").alias("high_water"),
        F.count(F.lit(1)).alias("movements_on_date"),
    )


def loan_activity_top(movements: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` loans with most movements, with active days, first and last dates and share.

    Per-loan counts use partial aggregation, so a loan holding a large part of
    the log costs no more than any other; the top ``k`` is taken with a
    distributed ordered limit and only those rows are numbered.
    """
    total = movements.select(F.count(F.lit(1))).scalar()
    per_loan = movements.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_distinct("op_date").alias("active_days"),
        F.min("op_date").alias("first_op_date"),
        F.max("op_date").alias("last_op_date"),
    )
    top = per_loan.orderBy(F.col("movements").desc(), F.col("loan_id").asc()).limit(k)
    order = Window.orderBy(F.col("movements").desc(), F.col("loan_id").asc())
    return top.select(
        F.row_number().over(order).cast(IntegerType()).alias("rank"),
        "loan_id",
        "movements",
        "active_days",
        "first_op_date",
        "last_op_date",
        (F.col("movements").cast("double") / total.cast("double")).alias("share"),
    )


def range_starts(movements: DataFrame, split_rows: int) -> DataFrame:
    """Per loan with many movements, the sorted ids at which a new range of about ``split_rows`` rows begins.

    The ids come from an even sample by hash, about 16 for each range, so ranges hold similar numbers of
    movements however their ids bunch. Loans too small to be cut have no row.
    """
    step = max(split_rows // 16, 1)
    per_range = -(-split_rows // step)
    sampled = movements.filter(F.pmod(F.xxhash64("movement_id"), F.lit(step)) == 0)
    ids = sampled.groupBy("loan_id").agg(F.array_sort(F.collect_set("movement_id")).alias("_ids"))
    starts = F.filter("_ids", lambda _, i: (i + 1) % per_range == 0)
    return ids.select("loan_id", starts.alias("_starts")).filter(F.size("_starts") > 0)


def loan_running_balance(movements: DataFrame, split_rows: int = 1_000_000) -> DataFrame:
    """Per movement: its position within the loan and the loan's running balance.

    The signed amount is +amount for a charge and -amount for a credit. A
    plain window per loan would put a loan holding a large share of the log
    into one task, so the scan is a two-pass prefix sum:

    1. loans with more than about ``split_rows`` movements are cut into id
       ranges of that many rows, at ids taken from a sample (at most about
       ``rows / split_rows`` cuts in all, so they are broadcast);
    2. per (loan, range) totals of those loans are prefix-summed over the
       ranges (a table of the same bound, broadcast);
    3. a window per (loan, range) adds the running sum within the range to
       the offset of the ranges before it.

    The sample only decides where ranges begin; every movement is summed.
    Smaller loans keep one range and behave as a plain window; the movement
    log itself is shuffled once, for that window.
    """
    m = movements.select(
        "movement_id",
        "loan_id",
        "op_date",
        (nature_sign(F.col("nature")) * F.coalesce(F.col("amount"), F.lit(0))).cast(RUNNING).alias("signed"),
    )
    cut = m.join(F.broadcast(range_starts(movements, split_rows)), "loan_id", "left")
    chunk = F.when(F.col("_starts").isNotNull(), starts_up_to(F.col("_starts"), F.col("movement_id"))).otherwise(0)
    chunked = cut.select(*m.columns, F.col("_starts").isNotNull().alias("_is_cut"), chunk.alias("_chunk"))
    # Only loans that are cut have ranges before a movement's own, so only they need offsets.
    totals = (
        chunked.filter("_is_cut")
        .groupBy("loan_id", "_chunk")
        .agg(F.sum("signed").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    )
    before = Window.partitionBy("loan_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "loan_id",
        "_chunk",
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_before"),
    )
    within = Window.partitionBy("loan_id", "_chunk").orderBy("movement_id")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = chunked.join(F.broadcast(offsets), ["loan_id", "_chunk"], "left")
    sum_before = F.coalesce(F.col("_sum_before"), F.lit(0))
    cnt_before = F.coalesce(F.col("_cnt_before"), F.lit(0))
    return joined.select(
        "movement_id",
        "loan_id",
        "op_date",
        (F.row_number().over(within) + cnt_before).cast(LongType()).alias("movement_seq"),
        (F.sum("signed").over(running) + sum_before).cast(RUNNING).alias("running_balance"),
    )


def balance_history(loans: DataFrame, movements: DataFrame, as_of: dt.date) -> DataFrame:
    """What each loan owed over time, as periods of one balance: from today's balance back through the movements since.

    Movements are summed per loan and day first, so a loan has at most one row per calendar day when its days are
    put in order, however many movements it has. The earliest period has no beginning.
    """
    d = as_date(as_of)
    parts = [c for c in loans.columns if c.startswith(("cap_", "int_", "pen_"))]
    owed = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in parts]).cast(RUNNING)
    signed = nature_sign(F.col("nature")) * F.coalesce(to_cents("amount"), F.lit(0))
    daily = movements.filter(F.col("op_date") <= d).groupBy("loan_id", "op_date").agg(F.sum(signed).alias("_change")).filter("_change <> 0")
    later = Window.partitionBy("loan_id").orderBy(F.col("op_date").desc())
    # Each day with a change ends the period before it; one more row stands for the period that is still running.
    ends = daily.select(
        "loan_id",
        F.date_sub("op_date", 1).alias("valid_to"),
        F.lead("op_date").over(later).alias("valid_from"),
        F.sum("_change").over(later.rowsBetween(Window.unboundedPreceding, 0)).alias("_since"),
    )
    newest = daily.groupBy("loan_id").agg(F.max("op_date").alias("valid_from"))
    balances = loans.select("loan_id", owed.alias("_owed"))
    running = balances.join(newest, "loan_id", "left").select("loan_id", "valid_from", d.alias("valid_to"), F.col("_owed").alias("balance"))
    past = balances.join(ends, "loan_id").select(
        "loan_id", "valid_from", "valid_to", (F.col("_owed") - from_cents("_since")).cast(RUNNING).alias("balance")
    )
    return running.unionByName(past)
