"""Which payment settles which installment: money in, oldest debt first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanfeed.functions.columns import days_between, from_cents, sum_cents
from loanfeed.functions.scan import Scan, running, with_ranges

PAID_PARTS = ("cap_ordinary", "cap_late", "cap_overdue", "int_ordinary", "int_late", "int_overdue")


def money_held(payments: DataFrame, split_rows: int = 1_000_000) -> DataFrame:
    """The payment lines whose money is still held in the end, and up to which level it fills the loan's pot (``level``, in cents).

    Picture a loan's running total as a level that rises with payments and sinks with reversals, below zero if need be.
    A line keeps what lies between the level before it, or zero, and the lowest level ever reached from then on.
    """
    order = ["paid_date", "transaction_no"]
    lines = payments.dropDuplicates(["transaction_no"]).select("loan_id", *order, sum_cents(*PAID_PARTS).alias("_cents"))
    levels = running(with_ranges(lines, "loan_id", order, split_rows), "loan_id", order, _after=Scan("_cents"))
    kept = running(levels, "loan_id", order, level=Scan("_after", "min", backwards=True))
    return kept.filter(F.col("level") > F.greatest(F.col("_after") - F.col("_cents"), F.lit(0))).select("loan_id", *order, "level")


def payment_waterfall(payments: DataFrame, installments: DataFrame, split_rows: int = 1_000_000) -> DataFrame:
    """One row per payment line and installment it pays, and one for the money of a line beyond the last installment.

    Lines and installments cut the same line of money, each by its own running total. Between two neighbouring cuts the
    money belongs to one line and one installment: those with the next cut of their kind. So no ranges are joined, and
    all scans are split where a loan has very many rows.
    """
    due = ["due_date", "installment_id"]
    owed = installments.select("loan_id", *due, sum_cents("principal", "interest").alias("_cents")).filter("_cents > 0")
    debts = running(with_ranges(owed, "loan_id", due, split_rows), "loan_id", due, level=Scan("_cents"))
    line, debt = F.struct("level", "transaction_no", "paid_date"), F.struct("level", "installment_id", "due_date")
    cuts = (
        money_held(payments, split_rows)
        .select("loan_id", "level", line.alias("_line"))
        .unionByName(debts.select("loan_id", "level", debt.alias("_debt")), allowMissingColumns=True)
        .groupBy("loan_id", "level")
        .agg(F.max("_line").alias("_line"), F.max("_debt").alias("_debt"))
    )
    spans = running(
        with_ranges(cuts, "loan_id", ["level"], split_rows),
        "loan_id",
        ["level"],
        _from=Scan("level", "max", before=True),
        _next_line=Scan("_line", "min", backwards=True),
        _next_debt=Scan("_debt", "min", backwards=True),
    )
    return spans.filter("_next_line IS NOT NULL").select(
        F.col("_next_line.transaction_no").alias("transaction_no"),
        "loan_id",
        F.col("_next_debt.installment_id").alias("installment_id"),
        F.col("_next_line.paid_date").alias("paid_date"),
        from_cents(F.col("level") - F.coalesce("_from", F.lit(0))).cast(DecimalType(18, 2)).alias("amount"),
        days_between("_next_line.paid_date", "_next_debt.due_date").alias("days_late"),
    )
