"""Figures over a loan's whole life: the rate it really costs, and how long loans stay free of default."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from loanfeed.functions.columns import CLOSED_LOAN_STATUSES, as_date, days_between, from_cents, norm_code, to_cents

STEPS = 60
LAST_STEP = 1e-9


def yearly_rate(flows: Column, amount: Column) -> Column:
    """The rate, in percent a year, at which ``flows`` (array of ``years``, ``amount``, all above 0) are worth ``amount``.

    The log of the value is convex and falls with the rate, so that Newton's steps come to its root from the left
    after the first, whatever the start: they need no bracket. A step leaves an error near its own square, so that the
    search ends with the first one below ``LAST_STEP``; a much smaller bound would be lost in rounding and never met.
    Each step goes through the flows once: the time grows with their number.
    """

    def step(state: Column, _: Column) -> Column:
        rate = state["rate"]
        # Discounting is taken relative to the flow that counts most, so that no rate overflows.
        pivot = F.when(rate < 0, state["last"]).otherwise(state["first"])

        def add(sums: Column, flow: Column) -> Column:
            worth = flow["amount"] * F.exp(-rate * (flow["years"] - pivot))
            return F.struct((sums["total"] + worth).alias("total"), (sums["aged"] + worth * flow["years"]).alias("aged"))

        def moved(sums: Column) -> Column:
            # The log of the value falls with the rate by the mean age of the flows.
            move = (F.log(sums["total"]) - rate * pivot - state["goal"]) / (sums["aged"] / sums["total"])
            return F.struct((rate + move).alias("rate"), (F.abs(move) <= LAST_STEP).alias("done"), *(state[k].alias(k) for k in ("first", "last", "goal")))

        nothing = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("aged"))
        return F.when(state["done"], state).otherwise(F.aggregate(flows, nothing, add, moved))

    years = F.transform(flows, lambda f: f["years"])
    start = F.struct(
        F.lit(0.0).alias("rate"), F.lit(False).alias("done"),
        F.array_min(years).alias("first"), F.array_max(years).alias("last"), F.log(amount).alias("goal"),
    )
    return 100 * F.expm1(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)["rate"])


def loan_effective_rates(loans: DataFrame, installments: DataFrame) -> DataFrame:
    """Per loan, the yearly rate at which its installments pay back what was lent.

    Installments are summed per loan and day before a loan's days are put together, so that row is bounded by the
    calendar. Null where no single rate exists: nothing lent or paid back, a negative installment, or one due by the start.
    """
    paid = F.coalesce(to_cents("principal"), F.lit(0)) + F.coalesce(to_cents("interest"), F.lit(0))
    daily = installments.groupBy("loan_id", "due_date").agg(F.sum(paid).alias("_paid"), F.min(paid).alias("_least"))
    flow = F.struct("due_date", "_paid")
    per_loan = daily.groupBy("loan_id").agg(
        F.sum("_paid").alias("_repaid"),
        F.min("_least").alias("_least"),
        F.min(F.when(F.col("_paid") > 0, F.col("due_date"))).alias("_first"),
        F.collect_list(F.when(F.col("_paid") > 0, flow)).alias("_flows"),
    )
    joined = loans.select("loan_id", "fixed_rate", "start_date", "amount").join(per_loan, "loan_id", "left")
    repaid, lent = F.coalesce("_repaid", F.lit(0)), to_cents("amount")
    flows = F.transform(
        "_flows",
        lambda f: F.struct((F.datediff(f["due_date"], F.col("start_date")) / 365).alias("years"), f["_paid"].cast("double").alias("amount")),
    )
    solvable = (lent > 0) & (repaid > 0) & (F.col("_least") >= 0) & (F.col("_first") > F.col("start_date"))
    rate = F.when(solvable & (repaid == lent), 0.0).when(solvable, yearly_rate(F.col("_by_age"), lent.cast("double")))
    return joined.withColumn("_by_age", F.when(solvable, flows)).select(
        "loan_id", "fixed_rate", from_cents(repaid).cast(DecimalType(18, 2)).alias("repaid_total"), rate.alias("effective_rate")
    )


def first_default_survival(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product and age with a default, the share of loans still free of default (product-limit estimate).

    A loan counts as at risk up to its default, or for as long as it was watched: to ``as_of``, or to its maturity if it is
    finished. Loans are counted per product and age first, so that the scans see one row per day of age.
    """
    d, status = as_date(as_of), norm_code("status")
    defaulted = F.col("first_default_date").isNotNull() & (F.col("first_default_date") <= d)
    finished = status.isNull() | status.isin(*CLOSED_LOAN_STATUSES)
    last = F.when(defaulted, F.col("first_default_date")).when(finished, F.least(d, F.col("maturity_date"))).otherwise(d)
    age = F.greatest(days_between(last, "start_date"), F.lit(0)).cast(IntegerType())
    counted = loans.groupBy("product_id", age.alias("age_days")).agg(F.count(F.lit(1)).alias("_loans"), F.count_if(defaulted).alias("defaults"))
    by_age = Window.partitionBy("product_id").orderBy("age_days")
    at_risk = counted.withColumn("at_risk", F.sum("_loans").over(by_age.rowsBetween(0, Window.unboundedFollowing))).filter("defaults > 0")
    kept = F.product(1 - F.col("defaults") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("product_id", "age_days", "at_risk", "defaults", kept.alias("survival"))
