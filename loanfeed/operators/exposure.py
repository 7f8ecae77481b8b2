"""What the lender stands to lose with each person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfeed.functions.columns import from_cents, is_open_loan, sum_cents
from loanfeed.sources.schemas import TOTAL


def obligor_exposure(loans: DataFrame, credit_lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Open principal and unused credit of each person across all their customer records, and their share of the total.

    `clusters` says which customer records are one person, as `customer_identity_clusters` does; a customer
    missing there is a person alone. Loans and lines are summed by customer before they meet the clusters, so
    a customer with a large share of all loans is one row by then. Persons with neither are left out.
    """
    owed = loans.filter(is_open_loan()).select(
        "customer_id", F.lit(1).alias("_loans"), sum_cents("cap_current", "cap_late", "cap_overdue", "cap_not_payable").alias("_owed"), F.lit(0).alias("_unused")
    )
    unused = credit_lines.select("customer_id", F.lit(0).alias("_loans"), F.lit(0).alias("_owed"), F.greatest(sum_cents("available"), F.lit(0)).alias("_unused"))
    sums = [F.sum(c).alias(c) for c in ("_loans", "_owed", "_unused")]
    customers = owed.unionByName(unused).groupBy("customer_id").agg(*sums)
    persons = (
        customers.join(clusters, "customer_id", "left")
        .groupBy(F.coalesce("cluster_id", "customer_id").alias("person_id"))
        .agg(F.coalesce(F.max("cluster_size"), F.lit(1)).cast("long").alias("customer_records"), *sums)
    )
    total = customers.agg(F.sum(F.col("_owed") + F.col("_unused")).cast("double"))
    exposure = F.col("_owed") + F.col("_unused")
    return persons.select(
        "person_id",
        "customer_records",
        F.col("_loans").alias("open_loans"),
        from_cents("_owed").cast(TOTAL).alias("principal_balance"),
        from_cents("_unused").cast(TOTAL).alias("unused_credit"),
        from_cents(exposure).cast(TOTAL).alias("exposure"),
        F.try_divide(exposure.cast("double"), total.scalar()).alias("share"),
    )
