"""Arrears risk: probability that an open current loan falls into arrears.

Features come from each loan's installment and payment history, computed
with two aggregations keyed by loan (payments are first matched to their
installment to measure how late each was paid). They use only what was known
on a given day. A logistic regression from Spark ML learns from features at an
earlier cutoff which loans that were current then have fallen into arrears
since, and scores today's current loans by features of today. Training and
scoring are distributed; nothing is collected except the model coefficients.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfeed.functions.columns import as_date, days_between, norm_code

FEATURES = [
    "term_days",
    "log_amount",
    "fixed_rate",
    "months_on_book",
    "installments",
    "due_installments",
    "paid_share",
    "late_paid_share",
    "mean_days_paid_late",
    "max_days_paid_late",
    "reversal_share",
    "interest_only_share",
]
ARREARS = ("A", "B")
CURRENT = "V"


def share(num: str, den: str) -> Column:
    """num / den, or 0 when den is 0 or null."""
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def loan_features(loans: DataFrame, installments: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per loan: terms, schedule progress and payment punctuality as known on `as_of` (nulls filled with 0).

    Payments after that day are left out, and an installment counts as paid if
    a payment had reached it by then; its present status is not read.
    """
    d = as_date(as_of)
    inst = installments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if(F.col("due_date") < d).alias("due_installments"),
    )
    due = installments.select("loan_id", "installment_id", "due_date").dropDuplicates(["loan_id", "installment_id"])
    lines = payments.filter(F.col("paid_date") <= d).dropDuplicates().join(due, ["loan_id", "installment_id"], "left")
    late_days = F.greatest(days_between("paid_date", "due_date"), F.lit(0))
    principal = F.coalesce(F.col("cap_ordinary"), F.lit(0)) + F.coalesce(F.col("cap_late"), F.lit(0)) + F.coalesce(
        F.col("cap_overdue"), F.lit(0)
    )
    negative = (principal < 0) | (F.coalesce(F.col("int_ordinary"), F.lit(0)) < 0)
    pay = lines.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct(F.when(F.col("due_date") < d, F.col("installment_id"))).alias("_paid_due"),
        F.count_if(F.col("paid_date") > F.col("due_date")).alias("_late_lines"),
        F.avg(late_days).alias("mean_days_paid_late"),
        F.max(late_days).alias("max_days_paid_late"),
        F.count_if(negative).alias("_reversals"),
        F.count_if(principal == 0).alias("_interest_only"),
    )
    base = loans.select(
        "loan_id",
        "status",
        days_between("maturity_date", "start_date").alias("term_days"),
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.col("fixed_rate").cast("double").alias("fixed_rate"),
        (F.months_between(d, F.col("start_date"))).alias("months_on_book"),
    )
    joined = base.join(inst, "loan_id", "left").join(pay, "loan_id", "left")
    out = joined.select(
        "loan_id",
        "status",
        "term_days",
        "log_amount",
        "fixed_rate",
        "months_on_book",
        "installments",
        "due_installments",
        share("_paid_due", "due_installments").alias("paid_share"),
        share("_late_lines", "_lines").alias("late_paid_share"),
        "mean_days_paid_late",
        "max_days_paid_late",
        share("_reversals", "_lines").alias("reversal_share"),
        share("_interest_only", "_lines").alias("interest_only_share"),
    )
    return out.fillna(0.0, subset=FEATURES).select(
        "loan_id", "status", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )


def labelled(features: DataFrame, installments: DataFrame, cutoff: dt.date) -> DataFrame:
    """Open loans that were running and not in arrears at `cutoff`, labelled 1 when in arrears or overdue since.

    `features` are those of the cutoff. A loan with an unpaid installment from
    before the cutoff was late already and teaches nothing about falling late.
    """
    s = norm_code("status")
    late_before = installments.filter(s.isin(*ARREARS) & (F.col("due_date") < as_date(cutoff))).select("loan_id")
    return (
        features.filter(s.isin(CURRENT, *ARREARS) & (F.col("months_on_book") > 0))
        .join(late_before, "loan_id", "left_anti")
        .withColumn("label", F.when(s.isin(*ARREARS), F.lit(1.0)).otherwise(F.lit(0.0)))
    )


def arrears_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


@dataclass
class ArrearsModel:
    model: PipelineModel
    holdout_auc: float | None


def train_arrears_model(data: DataFrame, holdout: float = 0.25, seed: int = 7) -> ArrearsModel:
    """Fits on a random share of the labelled loans and measures ROC AUC on the rest."""
    train, test = data.randomSplit([1.0 - holdout, holdout], seed=seed)
    model = arrears_pipeline().fit(train)
    auc = None
    if holdout > 0:
        scored = model.transform(test)
        if scored.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return ArrearsModel(model, auc)


def score_current_loans(model: ArrearsModel, features: DataFrame) -> DataFrame:
    """Probability of arrears for every open current loan."""
    current = features.filter(norm_code("status") == F.lit(CURRENT))
    scored = model.model.transform(current)
    return scored.select(
        "loan_id", vector_to_array(F.col("probability"))[1].alias("arrears_probability")
    )
