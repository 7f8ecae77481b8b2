"""Data-quality checks on the ledger: orphans, duplicate identities, exclusions, reconciliation."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from loanfeed.functions.columns import as_date, col, is_open_loan, norm_code, sum_parts
from loanfeed.functions.graph import connected_components


# Every reference between ledger tables checked by orphan_references:
# child table, child column, parent table, parent key.
REFERENCES = [
    ("installments", "loan_id", "loans", "loan_id"),
    ("payments", "loan_id", "loans", "loan_id"),
    ("movements", "loan_id", "loans", "loan_id"),
    ("loan_xref", "loan_id", "loans", "loan_id"),
    ("delivery_responses", "object_key", "loans", "loan_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("credit_lines", "customer_id", "customers", "customer_id"),
    ("loans", "credit_line_id", "credit_lines", "credit_line_id"),
    ("loans", "product_id", "products", "product_id"),
    ("loans", "frequency_id", "frequencies", "frequency_id"),
]
# Code references matched trimmed and case-insensitively.
CODE_REFERENCES = {("loans", "frequency_id")}


def _key_value(table: str, column: str) -> Column:
    value = norm_code(column) if (table, column) in CODE_REFERENCES or table == "frequencies" else F.col(column)
    return value.cast(StringType())


def _tagged(df: DataFrame, table: str, refs: list[tuple[str, str]]) -> DataFrame:
    """One scan of ``df`` giving (tag, value) rows for each of its columns in ``refs``."""
    pairs = [F.struct(F.lit(tag).alias("tag"), _key_value(table, column).alias("value")) for tag, column in refs]
    return df.select(F.explode(F.array(*pairs)).alias("r")).select("r.tag", "r.value").filter(
        F.col("value").isNotNull()
    )


def orphan_references(tables) -> DataFrame:
    """One row per reference: child rows with a value, orphan rows and orphan values.

    Each table is scanned once: child values of all its references are
    tagged and reduced to distinct (reference, value) pairs with row counts
    (partial aggregation, so a value repeated across much of a table is one
    row before it moves), then a single join against the tagged parent keys
    finds the orphans.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    by_parent: dict[str, set[str]] = {}
    for child, column, parent, key in REFERENCES:
        by_child.setdefault(child, []).append((f"{child}.{column}>{parent}", column))
        by_parent.setdefault(parent, set()).add(key)
    children = [_tagged(getattr(tables, child), child, refs) for child, refs in by_child.items()]
    parents = [
        _tagged(getattr(tables, parent), parent, [(f"{parent}.{key}", key) for key in sorted(keys)])
        for parent, keys in by_parent.items()
    ]
    pairs = reduce(DataFrame.unionByName, children).groupBy("tag", "value").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = pairs.withColumn("_parent", F.element_at(F.split(F.col("tag"), ">"), 2))
    parent_keys = (
        reduce(DataFrame.unionByName, parents)
        .select(F.element_at(F.split(F.col("tag"), "[.]"), 1).alias("_parent"), "value")
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    joined = pairs.join(parent_keys, ["_parent", "value"], "left")
    orphan = F.col("_found").isNull()
    counts = joined.groupBy("tag").agg(
        F.sum("_rows").cast(LongType()).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast(LongType()).alias("orphan_rows"),
        F.count_if(orphan).cast(LongType()).alias("orphan_ids"),
    )
    every = F.array(
        *[
            F.struct(
                F.lit(f"{child}.{column}>{parent}").alias("tag"),
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
            )
            for child, column, parent, _ in REFERENCES
        ]
    )
    spark = tables.loans.sparkSession
    names = spark.range(1).select(F.explode(every).alias("r")).select("r.*")
    out = names.join(F.broadcast(counts), "tag", "left")
    return out.select(
        "child_table",
        "child_column",
        "parent_table",
        F.coalesce(F.col("child_rows"), F.lit(0)).cast(LongType()).alias("child_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast(LongType()).alias("orphan_rows"),
        F.coalesce(F.col("orphan_ids"), F.lit(0)).cast(LongType()).alias("orphan_ids"),
    )


def normalised_identity(c: str | Column) -> Column:
    """Identity value without surrounding white space of any kind, upper-cased; empty becomes null and links nothing."""
    v = F.upper(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(v != F.lit(""), v)


def customer_identity_conflicts(customers: DataFrame) -> DataFrame:
    """Normalised tax ids held by two or more customers, with those customers' ids ascending."""
    ids = customers.select(normalised_identity("tax_id").alias("tax_id"), "customer_id").filter(
        F.col("tax_id").isNotNull()
    )
    per_tax = ids.groupBy("tax_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return per_tax.filter(F.col("customers") > 1)


def customer_identity_clusters(customers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected components of customers linked by a shared tax id or national id.

    Each identity value links its customers to the least of them, so no pairs
    within a group are built and a value shared by a large share of customers
    is folded before it is shuffled.
    """
    values = F.array(
        F.concat(F.lit("T:"), normalised_identity("tax_id")), F.concat(F.lit("N:"), normalised_identity("national_id"))
    )
    held = customers.select("customer_id", F.explode(values).alias("value")).filter(
        F.col("customer_id").isNotNull() & F.col("value").isNotNull()
    )
    shared = held.groupBy("value").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).filter("a < b")
    links = held.join(shared.select("value", "a"), "value").select("a", F.col("customer_id").alias("b"))
    groups = connected_components(customers.sparkSession, links, max_rounds)
    everyone = customers.select("customer_id").filter(F.col("customer_id").isNotNull())
    labels = everyone.distinct().join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    labels = labels.withColumn("component", F.coalesce("component", "customer_id"))
    clusters = labels.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return everyone.join(labels, "customer_id").join(clusters, "component").select("customer_id", "cluster_id", "cluster_size")


def identity_typo_pairs(customers: DataFrame) -> DataFrame:
    """Pairs of customers whose identifiers differ by one character inserted, removed or replaced.

    Every distinct value is posted under what is left of it without one character. Values of one length that share
    such a rest, taken at the same place, differ by a replaced character; a value equal to the rest of another lacks one of its
    characters. All that meets is a pair of the result, and each pair of values meets once.
    """
    fields = ("tax_id", "national_id", "external_person_id")
    named = F.array(*[F.struct(F.lit(c).alias("identifier"), normalised_identity(c).alias("value")) for c in fields])
    held = customers.select("customer_id", F.explode(named).alias("_id")).select("_id.*", "customer_id").filter("value IS NOT NULL AND customer_id IS NOT NULL")
    values = held.select("identifier", "value").distinct()
    without = "concat(substring(value, 1, place - 1), substring(value, place + 1))"
    rests = values.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("value")))).withColumn("rest", F.expr(without))
    replaced = rests.alias("a").join(rests.alias("b"), ["identifier", "place", "rest"]).filter("a.value < b.value").select("identifier", "a.value", F.col("b.value").alias("_other"))
    shorter = values.withColumnRenamed("value", "rest")
    removed = rests.select("identifier", "value", "rest").distinct().join(shorter, ["identifier", "rest"]).select("identifier", "value", F.col("rest").alias("_other"))
    near = replaced.unionByName(removed)
    other = held.select("identifier", F.col("value").alias("_other"), F.col("customer_id").alias("_other_id"))
    pairs = near.join(held, ["identifier", "value"]).join(other, ["identifier", "_other"]).filter("customer_id <> _other_id")
    first = F.col("customer_id") < F.col("_other_id")
    return pairs.select(
        "identifier",
        F.least("customer_id", "_other_id").alias("customer_id"),
        F.greatest("customer_id", "_other_id").alias("other_customer_id"),
        F.when(first, F.col("value")).otherwise(F.col("_other")).alias("value"),
        F.when(first, F.col("_other")).otherwise(F.col("value")).alias("other_value"),
    )


# Reasons an open loan gets no balance record, in the order they are tested.
EXCLUSION_REASONS = ("unknown_product", "unknown_frequency", "missing_customer")


def report_exclusions(loans: DataFrame, products: DataFrame, frequencies: DataFrame, customers: DataFrame) -> DataFrame:
    """Open loans the balance report leaves out, with the first reason that applies."""
    open_ = loans.filter(is_open_loan(F.col("status"))).select(
        "loan_id", "product_id", norm_code("frequency_id").alias("_freq"), "customer_id"
    )
    prod = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    freq = frequencies.select(norm_code("frequency_id").alias("_freq")).distinct().withColumn("_f", F.lit(True))
    cust = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    joined = open_.join(prod, "product_id", "left").join(freq, "_freq", "left").join(cust, "customer_id", "left")
    reason = (
        F.when(F.col("_p").isNull(), F.lit(EXCLUSION_REASONS[0]))
        .when(F.col("_f").isNull(), F.lit(EXCLUSION_REASONS[1]))
        .when(F.col("_c").isNull(), F.lit(EXCLUSION_REASONS[2]))
    )
    return joined.select("loan_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def overdue_reconciliation(loans: DataFrame, installments: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans whose overdue principal on the loan row differs from that of their aged installments."""
    d = as_date(as_of)
    aged = installments.filter(F.col("payable_date") < d).groupBy("loan_id").agg(
        F.sum(sum_parts("cap_current", "cap_late", "cap_overdue", "cap_not_payable")).alias("_inst")
    )
    joined = loans.select("loan_id", sum_parts("cap_late", "cap_overdue").alias("loan_overdue")).join(
        aged, "loan_id", "left"
    )
    inst = F.coalesce(F.col("_inst"), F.lit(0)).cast(DecimalType(14, 2))
    out = joined.select(
        "loan_id",
        "loan_overdue",
        inst.alias("installment_overdue"),
        (F.col("loan_overdue") - inst).cast(DecimalType(14, 2)).alias("difference"),
    )
    return out.filter(F.col("loan_overdue").isNull() | (F.col("loan_overdue") != F.col("installment_overdue")))


def installment_payment_reconciliation(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Installments whose settled principal differs from the payments received, and payments of no installment.

    Payment lines that share a transaction number are copies. Both tables are
    tagged and summed in one aggregation by loan and installment, so no join
    is needed; lines without an installment number form one row per loan.
    """
    paid = F.col("cap_ordinary") + F.col("cap_late") + F.col("cap_overdue")
    lines = payments.groupBy("transaction_no").agg(F.max(F.struct("loan_id", "installment_id", paid.alias("paid"))).alias("l")).select("l.*")
    left = F.col("cap_current") + F.col("cap_late") + F.col("cap_overdue") + F.col("cap_not_payable")
    money, total = DecimalType(14, 2), DecimalType(18, 2)
    owed = installments.select(
        "loan_id", "installment_id", F.lit(True).alias("owed"), (F.col("principal") - left).cast(money).alias("settled"), F.lit(None).cast(total).alias("paid")
    )
    received = lines.select(
        "loan_id", "installment_id", F.lit(False).alias("owed"), F.lit(None).cast(money).alias("settled"), F.col("paid").cast(total).alias("paid")
    )
    both = owed.unionByName(received).groupBy("loan_id", "installment_id").agg(
        F.max("owed").alias("has_installment"), F.max("settled").alias("settled"), F.coalesce(F.sum("paid"), F.lit(0)).cast(total).alias("received_principal")
    )
    settled = F.when(F.col("has_installment"), F.col("settled")).otherwise(F.lit(0)).cast(money)
    out = both.select("loan_id", "installment_id", "has_installment", settled.alias("settled_principal"), "received_principal")
    out = out.withColumn("difference", (F.col("settled_principal") - F.col("received_principal")).cast(total))
    return out.filter(~F.col("has_installment") | F.col("difference").isNull() | (F.col("difference") != 0))
