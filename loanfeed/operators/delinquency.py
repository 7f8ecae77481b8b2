"""Delinquency of each loan: installment counters, oldest arrears, days past due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfeed.functions.columns import ARREARS_STATUSES, PAID_STATUS, as_date, days_between, norm_code


def in_arrears(status: Column) -> Column:
    return norm_code(status).isin(*ARREARS_STATUSES)


def started_unpaid(as_of: dt.date) -> Column:
    s = norm_code(F.col("status"))
    return (F.col("start_date") <= as_of_lit(as_of)) & s.isNotNull() & (s != F.lit(PAID_STATUS))


def as_of_lit(as_of) -> Column:
    return as_date(as_of)


def installment_counters(installments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per loan over started unpaid installments: the highest number and how many are in arrears."""
    started = installments.filter(started_unpaid(as_of))
    return started.groupBy("loan_id").agg(
        F.max("installment_id").alias("current_installment"),
        F.count_if(in_arrears(F.col("status"))).alias("installments_in_arrears"),
    )


def oldest_arrears(installments: DataFrame) -> DataFrame:
    """Per loan with installments in arrears or overdue: the earliest due date and their number."""
    return (
        installments.filter(in_arrears(F.col("status")))
        .groupBy("loan_id")
        .agg(F.min("due_date").alias("oldest_arrears_due"), F.count(F.lit(1)).alias("arrears_installments"))
    )


def days_past_due(oldest_arrears_due: Column, as_of: dt.date) -> Column:
    """Business date minus the oldest arrears due date; 0 without arrears, negative if due later."""
    d = as_date(as_of)
    return days_between(d, F.coalesce(oldest_arrears_due, d))


def delinquency_columns(as_of: dt.date) -> list[Column]:
    """Aggregates over a loan's installments giving all delinquency figures in one pass."""
    started = started_unpaid(as_of)
    arrears = in_arrears(F.col("status"))
    return [
        F.max(F.when(started, F.col("installment_id"))).alias("current_installment"),
        F.count_if(started & arrears).alias("_started_arrears"),
        F.count_if(started).alias("_started"),
        F.min(F.when(arrears, F.col("due_date"))).alias("oldest_arrears_due"),
    ]


def delinquency_status(loans: DataFrame, installments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per loan: first default date, oldest arrears, days past due and counters.

    Counters and oldest arrears come from one aggregation of the installments
    (one scan, one shuffle on ``loan_id``) joined to the loans.
    """
    per_loan = installments.groupBy("loan_id").agg(*delinquency_columns(as_of))
    joined = loans.select("loan_id", "first_default_date").join(per_loan, "loan_id", "left")
    return joined.select(
        "loan_id",
        "first_default_date",
        "oldest_arrears_due",
        days_past_due(F.col("oldest_arrears_due"), as_of).alias("days_past_due"),
        "current_installment",
        F.when(F.col("_started") > 0, F.col("_started_arrears")).alias("installments_in_arrears"),
    )
