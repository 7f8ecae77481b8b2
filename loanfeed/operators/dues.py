"""Dues falling in each month of the horizon.

Unpaid installments give a principal and an interest amount still due; each
is placed in the calendar month of its due date, counted from the business
month (month 0 includes the days before the business date). Interest is taxed
per month and rounded to cents before principal is added.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from loanfeed.functions.columns import PAID_STATUS, as_date, decimal_literal, from_cents, norm_code, sum_parts, to_cents
from loanfeed.sources.schemas import MONEY

HORIZON_MONTHS = 19
DEFAULT_TAX_FACTOR = Decimal("1.16")


def month_label(offset: Column) -> Column:
    """'PAGOMES' followed by the month offset as two digits."""
    return F.concat(F.lit("PAGOMES"), F.lpad(offset.cast("string"), 2, "0"))


def month_spine(spark: SparkSession, as_of: dt.date, months: int = HORIZON_MONTHS) -> DataFrame:
    """The calendar months of the horizon: offset, label, first and last day."""
    d = as_date(as_of)
    offset = F.col("id").cast(IntegerType())
    month_end = F.last_day(F.add_months(d, offset))
    return spark.range(months).select(
        offset.alias("month_offset"),
        month_label(offset).alias("label"),
        F.trunc(month_end, "month").alias("month_start"),
        month_end.alias("month_end"),
    )


def month_offset(date: Column, as_of: dt.date) -> Column:
    """Calendar months from the business month to the month of ``date``."""
    d = as_date(as_of)
    return ((F.year(date) - F.year(d)) * 12 + (F.month(date) - F.month(d))).cast(IntegerType())


def _tax(tax_factor) -> Column:
    return decimal_literal(tax_factor)


def unpaid(status: Column) -> Column:
    s = norm_code(status)
    return s.isNotNull() & (s != F.lit(PAID_STATUS))


def principal_due(as_of: dt.date) -> Column:
    """Outstanding principal if already due before the business date, else the scheduled principal."""
    d = as_date(as_of)
    outstanding = sum_parts("cap_current", "cap_late", "cap_overdue", "cap_not_payable")
    return F.when(F.col("due_date") < d, outstanding).otherwise(F.col("principal")).cast(MONEY)


def interest_due(as_of: dt.date, project_future_interest: bool = False) -> Column:
    """Interest balance plus the unaccrued interest, which future installments have only if it is projected."""
    d = as_date(as_of)
    balance = sum_parts("int_accrued", "int_late", "int_overdue", "int_off_book")
    unaccrued = F.col("interest") - F.col("accrued_to_date")
    if project_future_interest:
        return (balance + unaccrued).cast(MONEY)
    return F.when(F.col("due_date") > d, balance).otherwise(balance + unaccrued).cast(MONEY)


def installment_dues(installments: DataFrame, as_of: dt.date, project_future_interest: bool = False) -> DataFrame:
    """Principal and interest still due for each unpaid installment."""
    return installments.filter(unpaid(F.col("status"))).select(
        "loan_id",
        "installment_id",
        "due_date",
        principal_due(as_of).alias("principal_due"),
        interest_due(as_of, project_future_interest).alias("interest_due"),
    )


def _in_horizon(offset: Column, months: int) -> Column:
    return offset.between(F.lit(0), F.lit(months - 1))


def dues_by_month(
    dues: DataFrame, as_of: dt.date, tax_factor=DEFAULT_TAX_FACTOR, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Per loan and month of the horizon: principal, taxed interest and fees (0)."""
    k = month_offset(F.col("due_date"), as_of)
    within = dues.withColumn("month_offset", k).filter(_in_horizon(F.col("month_offset"), months))
    agg = within.groupBy("loan_id", "month_offset").agg(
        F.sum("principal_due").cast(MONEY).alias("principal"),
        F.round(F.sum("interest_due") * _tax(tax_factor), 2).cast(MONEY).alias("interest"),
    )
    return agg.select(
        "loan_id",
        "month_offset",
        month_label(F.col("month_offset")).alias("label"),
        "principal",
        "interest",
        F.lit(0).cast(MONEY).alias("fees"),
    )


def month_columns(
    offset: Column,
    principal_cents: Column,
    interest_cents: Column,
    tax_factor=DEFAULT_TAX_FACTOR,
    months: int = HORIZON_MONTHS,
    prefix: str = "PAGOMES",
) -> list[Column]:
    """Aggregate expressions, one zero-filled total due per month of the horizon.

    Takes per-row month offsets and amounts in cents (see ``to_cents``);
    interest is taxed and rounded to cents per month before principal is
    added, and a month whose principal or interest sum is null counts 0.
    """
    cols = []
    for k in range(months):
        hit = offset == F.lit(k)
        p = from_cents(F.sum(F.when(hit, principal_cents)))
        i = F.round(from_cents(F.sum(F.when(hit, interest_cents))) * _tax(tax_factor), 2)
        cols.append(F.coalesce((p + i).cast(MONEY), F.lit(0).cast(MONEY)).alias(f"{prefix}{k:02d}"))
    return cols


def dues_pivot(
    dues: DataFrame, as_of: dt.date, tax_factor=DEFAULT_TAX_FACTOR, months: int = HORIZON_MONTHS
) -> DataFrame:
    """One row per loan with dues in the horizon, a zero-filled column per month.

    One conditional aggregation over the dues (one shuffle), equal to
    grouping by loan and month and pivoting the month labels.
    """
    k = month_offset(F.col("due_date"), as_of)
    within = dues.select(
        "loan_id",
        k.alias("_k"),
        to_cents("principal_due").alias("_p"),
        to_cents("interest_due").alias("_i"),
    ).filter(_in_horizon(F.col("_k"), months))
    return within.groupBy("loan_id").agg(
        *month_columns(F.col("_k"), F.col("_p"), F.col("_i"), tax_factor, months)
    )
