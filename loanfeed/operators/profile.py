"""Loan and customer profiles: terms, codes, credit limits, balances, identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfeed.functions.columns import days_between, norm_code, product_code, status_code, sum_parts
from loanfeed.sources.schemas import MONEY


def loan_balances(loans: DataFrame) -> DataFrame:
    """Adds principal, overdue principal, interest and penalty balances (null if a part is)."""
    return loans.withColumns(
        {
            "principal_balance": sum_parts("cap_current", "cap_late", "cap_overdue", "cap_not_payable"),
            "overdue_principal": sum_parts("cap_late", "cap_overdue"),
            "interest_balance": sum_parts("int_accrued", "int_late", "int_overdue", "int_off_book"),
            "penalty_balance": sum_parts("pen_current", "pen_overdue", "pen_nonperforming"),
        }
    )


def frequency_labels(frequencies: DataFrame) -> DataFrame:
    """Frequency code (trimmed, upper-cased) and its upper-cased description, one row per code."""
    return frequencies.groupBy(norm_code("frequency_id").alias("_frequency")).agg(
        F.min(F.upper(F.col("description"))).alias("frequency_label")
    )


def _with_credit_line(loans: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Adds `authorized`, `available` and `_line` (true if the line exists).

    Most loans have no credit line. They get a key of their own each, so they
    don't meet in one partition. Lines are reduced to one row per id, which
    lets the optimizer drop the join where no line column is used.
    """
    key = F.coalesce(F.col("credit_line_id").cast("string"), F.concat(F.lit("none "), F.col("loan_id").cast("string")))
    lines = (
        credit_lines.filter(F.col("credit_line_id").isNotNull())
        .groupBy(F.col("credit_line_id").cast("string").alias("_line_key"))
        .agg(F.max(F.struct("authorized", "available")).alias("_limits"))
    )
    joined = loans.withColumn("_key", key).join(lines, F.col("_key") == F.col("_line_key"), "left")
    return joined.withColumns(
        {
            "authorized": F.col("_limits.authorized"),
            "available": F.col("_limits.available"),
            "_line": F.col("_line_key").isNotNull(),
        }
    )


def credit_limits(loans: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Per loan: whether its credit line exists, the limit and the available credit.

    The limit is the line's authorized amount, else the loan amount; the
    available credit is the line's, else 0 (overdrawn lines stay negative).
    """
    joined = _with_credit_line(loans.select("loan_id", "credit_line_id", "amount"), credit_lines)
    return joined.select(
        "loan_id",
        "credit_line_id",
        F.col("_line").alias("line_found"),
        F.coalesce(F.col("authorized"), F.col("amount")).cast(MONEY).alias("credit_limit"),
        F.coalesce(F.col("available"), F.lit(0)).cast(MONEY).alias("available_credit"),
    )


PROFILE_COLUMNS = [
    "loan_id",
    "customer_id",
    "product_code",
    "branch_id",
    "term_days",
    "status_code",
    "credit_limit",
    "available_credit",
    "principal_balance",
    "overdue_principal",
    "interest_balance",
    "penalty_balance",
    "start_date",
    "frequency_label",
    "fixed_rate",
]


def loan_profile(
    loans: DataFrame, credit_lines: DataFrame, products: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Terms, status code, credit limit and balances of loans with a known product and frequency."""
    return loan_profile_wide(loans, credit_lines, products, frequencies).select(*PROFILE_COLUMNS)


def loan_profile_wide(
    loans: DataFrame,
    credit_lines: DataFrame,
    products: DataFrame,
    frequencies: DataFrame,
    product_codes: dict[int, str] | None = None,
) -> DataFrame:
    """The loan profile plus the loan's first default date, as the balance report needs it.

    Products and frequencies are small code tables; adaptive execution
    broadcasts them once their measured size is under the broadcast
    threshold, and shuffles otherwise.
    """
    known_products = products.select("product_id").distinct()
    freq = frequency_labels(frequencies)
    base = (
        loans.join(known_products, "product_id", "left_semi")
        .join(freq, norm_code(loans["frequency_id"]) == freq["_frequency"], "inner")
    )
    base = loan_balances(base)
    joined = _with_credit_line(base, credit_lines)
    return joined.select(
        "loan_id",
        "customer_id",
        product_code("product_id", product_codes).alias("product_code"),
        "branch_id",
        days_between("maturity_date", "start_date").alias("term_days"),
        status_code("status").alias("status_code"),
        F.coalesce(F.col("authorized"), F.col("amount")).cast(MONEY).alias("credit_limit"),
        F.coalesce(F.col("available"), F.lit(0)).cast(MONEY).alias("available_credit"),
        "principal_balance",
        "overdue_principal",
        "interest_balance",
        "penalty_balance",
        "start_date",
        "frequency_label",
        "fixed_rate",
        "first_default_date",
    )


def customer_profile(customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Customers owning at least one profiled loan, as stored, once each."""
    owners = profile.select("customer_id")
    return customers.join(owners, "customer_id", "left_semi").select(
        "customer_id", "tax_id", "national_id", "external_person_id", "account_no"
    )


def legacy_id_match(loans: DataFrame, loan_xref: DataFrame) -> DataFrame:
    """Every loan with the legacy ids it was migrated from; loans without one keep a null row."""
    xref = loan_xref.select("loan_id", "legacy_loan_id", "migrated_on")
    return loans.select("loan_id").join(xref, "loan_id", "left")
