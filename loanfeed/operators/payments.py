"""Payment history: last payment dates, interest-only payers, duplicates, daily activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfeed.sources.schemas import MONEY, TOTAL


def principal_line() -> Column:
    """A line that paid principal; ordinary principal counts twice, as the ledger's test does.

    A null part makes the sum null, and such a line does not count.
    """
    paid = F.col("cap_ordinary") + F.col("cap_ordinary") + F.col("cap_late") + F.col("cap_overdue")
    return F.coalesce(paid > F.lit(0), F.lit(False))


def interest_line() -> Column:
    paid = F.col("int_ordinary") + F.col("int_late") + F.col("int_overdue")
    return F.coalesce(paid > F.lit(0), F.lit(False))


def payment_date_columns() -> list[Column]:
    """Aggregates giving the latest principal and interest payment dates of a loan."""
    return [
        F.max(F.when(principal_line(), F.col("paid_date"))).alias("last_principal_paid"),
        F.max(F.when(interest_line(), F.col("paid_date"))).alias("last_interest_paid"),
    ]


def last_payment_summary(payments: DataFrame) -> DataFrame:
    """Per paying loan: latest principal and interest dates, in one aggregation.

    A max per loan equals keeping rank 1 by date; repeated lines and several
    lines on a day cannot produce two rows.
    """
    return payments.groupBy("loan_id").agg(*payment_date_columns())


def payment_dates(start_date: Column, last_principal: Column, last_interest: Column, independent_dates: bool) -> list[Column]:
    principal = F.coalesce(last_principal, start_date)
    if independent_dates:
        interest = F.coalesce(last_interest, start_date)
    else:
        # The interest date is kept only for loans that also paid principal.
        interest = F.when(last_principal.isNotNull(), F.coalesce(last_interest, start_date)).otherwise(start_date)
    return [principal.alias("last_principal_payment_date"), interest.alias("last_interest_payment_date")]


def last_payment_dates(loans: DataFrame, payments: DataFrame, independent_dates: bool = False) -> DataFrame:
    """One row per loan with its last principal and interest payment dates, else its start date."""
    joined = loans.select("loan_id", "start_date").join(last_payment_summary(payments), "loan_id", "left")
    return joined.select(
        "loan_id",
        *payment_dates(F.col("start_date"), F.col("last_principal_paid"), F.col("last_interest_paid"), independent_dates),
    )


def interest_only_payment_loans(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans with interest lines and no principal line, whose interest date falls back to the start."""
    lines = payments.select(
        "loan_id",
        "installment_id",
        "paid_date",
        "cap_ordinary",
        "cap_late",
        "cap_overdue",
        "int_ordinary",
        "int_late",
        "int_overdue",
        "transaction_no",
        principal_line().alias("_principal"),
        interest_line().alias("_interest"),
    )
    per_loan = lines.groupBy("loan_id").agg(
        F.count_if(F.col("_principal")).alias("_principal_lines"),
        F.count_distinct(
            F.when(
                F.col("_interest"),
                F.struct(
                    "installment_id", "paid_date", "cap_ordinary", "cap_late", "cap_overdue",
                    "int_ordinary", "int_late", "int_overdue", "transaction_no",
                ),
            )
        ).alias("interest_lines"),
        F.max(F.when(F.col("_interest"), F.col("paid_date"))).alias("last_interest_date"),
    )
    qualifying = per_loan.filter((F.col("_principal_lines") == 0) & (F.col("interest_lines") > 0))
    return qualifying.join(loans.select("loan_id", "start_date"), "loan_id").select(
        "loan_id", "interest_lines", "last_interest_date", "start_date"
    )


def duplicate_payment_lines(payments: DataFrame) -> DataFrame:
    """Transaction numbers loaded on more than one row, with the number of copies."""
    principal = (F.col("cap_ordinary") + F.col("cap_late") + F.col("cap_overdue")).cast(MONEY)
    per_txn = payments.groupBy("transaction_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("loan_id").alias("loan_id"),
        F.first("paid_date").alias("paid_date"),
        F.first(principal).alias("principal_paid"),
    )
    return per_txn.filter(F.col("copies") > 1).select(
        "transaction_no", "loan_id", "paid_date", "principal_paid", "copies"
    )


def payment_activity_daily(payments: DataFrame) -> DataFrame:
    """Per payment date over distinct lines: lines, paying loans, principal and interest, reversals."""
    distinct_lines = payments.dropDuplicates()
    principal = F.col("cap_ordinary") + F.col("cap_late") + F.col("cap_overdue")
    interest = F.col("int_ordinary") + F.col("int_late") + F.col("int_overdue")
    amounts = ["cap_ordinary", "cap_late", "cap_overdue", "int_ordinary", "int_late", "int_overdue"]
    negative = F.lit(False)
    for a in amounts:
        negative = negative | F.coalesce(F.col(a) < F.lit(0), F.lit(False))
    return distinct_lines.groupBy("paid_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("loan_id").alias("loans"),
        F.coalesce(F.sum(principal), F.lit(0)).cast(TOTAL).alias("principal_paid"),
        F.coalesce(F.sum(interest), F.lit(0)).cast(TOTAL).alias("interest_paid"),
        F.count_if(negative).alias("reversal_lines"),
    )
