"""Closing a month: the loans' state at month end, and the credit bureau's file of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfeed.functions.columns import as_date, from_cents, norm_code, sum_cents, sum_parts
from loanfeed.operators.delinquency import days_past_due, in_arrears
from loanfeed.operators.history import month_rows
from loanfeed.operators.quality import normalised_identity
from loanfeed.operators.waterfall import PAID_PARTS
from loanfeed.sources.schemas import MONEY, SCHEMAS

# Loans that have no month-end row: paid, cancelled or not yet active. Written-off loans keep theirs.
NOT_LIVE = ("P", "C", "I")
HISTORY_MONTHS = 24


def month_of(column: str, as_of: dt.date) -> Column:
    """Whether a date lies in the calendar month of `as_of`, written on the bare column so that scans can skip files."""
    return F.col(column).between(F.lit(as_of.replace(day=1)), F.last_day(as_date(as_of)))


def loans_at_month_end(loans: DataFrame, installments: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per loan that is live on `as_of`: days past due, principal, and what fell due and was paid in its month.

    Installments are read once for both arrears and dues. Payment lines of the month are made single by
    transaction before they are summed, so a loan with very many lines is spread over all tasks.
    """
    status = norm_code("status")
    live = loans.filter((F.col("start_date") <= as_date(as_of)) & status.isNotNull() & ~status.isin(*NOT_LIVE))
    owed = installments.groupBy("loan_id").agg(
        F.min(F.when(in_arrears(F.col("status")), F.col("due_date"))).alias("_oldest"),
        F.sum(F.when(month_of("due_date", as_of), sum_cents("principal", "interest"))).alias("_due"),
    )
    lines = payments.filter(month_of("paid_date", as_of)).groupBy("transaction_no", "loan_id").agg(F.max(sum_cents(*PAID_PARTS)).alias("_cents"))
    paid = lines.groupBy("loan_id").agg(F.sum("_cents").alias("_paid"))
    return live.join(owed, "loan_id", "left").join(paid, "loan_id", "left").select(
        "loan_id",
        F.lit(as_of).alias("month_end"),
        F.greatest(days_past_due(F.col("_oldest"), as_of), F.lit(0)).alias("days_past_due"),
        sum_parts("cap_current", "cap_late", "cap_overdue", "cap_not_payable").alias("principal_balance"),
        from_cents(F.coalesce("_due", F.lit(0))).cast(MONEY).alias("amount_due"),
        from_cents(F.coalesce("_paid", F.lit(0))).cast(MONEY).alias("amount_paid"),
        F.lit(None).cast("int").alias("reminders"),
    )


def history_after_close(month_ends: DataFrame, closed: DataFrame, as_of: dt.date) -> DataFrame:
    """The month-end history with the month of `as_of` replaced by `closed`; repeated rows of other months appear once."""
    columns = SCHEMAS["loan_month_ends"].fieldNames()
    others = month_rows(month_ends.filter(F.col("month_end") != as_date(as_of)))
    return others.select(columns).unionByName(closed.select(columns))


def _month_ends(month_end: dt.date, months: int) -> list[dt.date]:
    """`month_end` and the last day of each earlier calendar month, newest first."""
    days = [month_end]
    while len(days) < months:
        days.append(days[-1].replace(day=1) - dt.timedelta(days=1))
    return days


def arrears_digit(days: Column) -> Column:
    """`0` current, `1` up to 30 days late, `2` up to 60, `3` up to 90, `4` more, `-` unknown."""
    return (
        F.when(days.isNull(), "-").when(days <= 0, "0").when(days <= 30, "1").when(days <= 60, "2").when(days <= 90, "3").otherwise("4")
    )


def credit_bureau_report(month_ends: DataFrame, loans: DataFrame, customers: DataFrame, month_end: dt.date) -> DataFrame:
    """Every loan with a row at `month_end`: its holder's identity, balance and payment history, newest month first.

    `rejected` names what a bureau would refuse the record for: `no loan`, `no customer` or `no identity`.
    Repeated rows are equal, so a maximum per month takes each once and the history is grouped a single time.
    """
    days = _month_ends(month_end, HISTORY_MONTHS)
    at = [F.col("month_end") == F.lit(d) for d in days]
    histories = month_ends.filter(F.col("month_end").isin(days)).groupBy("loan_id").agg(
        F.max(at[0]).alias("_reported"),
        F.max(F.when(at[0], F.col("principal_balance"))).alias("principal_balance"),
        F.max("days_past_due").alias("worst_days_past_due"),
        *[F.max(F.when(here, F.col("days_past_due"))).alias(f"_days_{i}") for i, here in enumerate(at)],
    )
    owners = loans.select("loan_id", "customer_id", F.lit(True).alias("_loan"))
    people = customers.select(
        "customer_id", normalised_identity("tax_id").alias("tax_id"), normalised_identity("national_id").alias("national_id"),
        F.lit(True).alias("_customer"),
    )
    joined = histories.filter("_reported").join(owners, "loan_id", "left").join(people, "customer_id", "left")
    return joined.select(
        "loan_id",
        "tax_id",
        "national_id",
        F.col("_days_0").alias("days_past_due"),
        "principal_balance",
        F.concat(*[arrears_digit(F.col(f"_days_{i}")) for i in range(len(days))]).alias("payment_history"),
        "worst_days_past_due",
        F.when(F.col("_loan").isNull(), "no loan")
        .when(F.col("_customer").isNull(), "no customer")
        .when(F.col("tax_id").isNull() & F.col("national_id").isNull(), "no identity")
        .alias("rejected"),
    )
