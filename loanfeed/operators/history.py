"""Month-end history of loans: movement between days-past-due buckets and a three-month arrears forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanfeed.functions.columns import as_date

GONE = "gone"


def month_rows(month_ends: DataFrame) -> DataFrame:
    """One row per loan and month end; repeated rows are copies."""
    values = [c for c in month_ends.columns if c not in ("loan_id", "month_end")]
    once = month_ends.groupBy("loan_id", "month_end").agg(F.max(F.struct(*values)).alias("_row"))
    return once.select("loan_id", "month_end", "_row.*")


def past_due_bucket(days: Column) -> Column:
    return (
        F.when(days <= 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")
    )


def delinquency_roll_rates(month_ends: DataFrame) -> DataFrame:
    """Per month end and bucket, where its loans stood one month later; `gone` if they have no row then.

    Rows are counted by loan and month through one self-join on both; the
    shares come from the few counted rows.
    """
    rows = month_rows(month_ends).select(
        "loan_id", "month_end", past_due_bucket(F.col("days_past_due")).alias("from_bucket"), "principal_balance"
    )
    later = rows.select("loan_id", F.last_day(F.add_months("month_end", -1)).alias("month_end"), F.col("from_bucket").alias("to_bucket"))
    newest = month_ends.agg(F.max("month_end").alias("_newest"))
    moved = (
        rows.join(later, ["loan_id", "month_end"], "left")
        .withColumn("to_bucket", F.coalesce("to_bucket", F.lit(GONE)))
        .groupBy("month_end", "from_bucket", "to_bucket")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("principal_balance"), F.lit(0)).cast(DecimalType(18, 2)).alias("principal_balance"),
        )
    )
    moved = moved.join(F.broadcast(newest), F.col("month_end") < F.col("_newest")).drop("_newest")
    totals = moved.groupBy("month_end", "from_bucket").agg(F.sum("loans").alias("_all"))
    return moved.join(totals, ["month_end", "from_bucket"]).select(
        "month_end", "from_bucket", "to_bucket", "loans", "principal_balance", (F.col("loans") / F.col("_all")).alias("share")
    )


BUCKETS = ("current", "1-30", "31-60", "61-90", "91+", GONE)


def delinquency_projection(month_ends: DataFrame, months: int = 12) -> DataFrame:
    """Loans and principal expected in each bucket over the coming months, if loans keep moving as they did.

    The moves of all months together give one rate for each pair of buckets, and the newest month end is carried
    forward by them. Both come out of Spark as a few rows; the steps over six buckets are plain arithmetic.
    """
    rates = {b: {b: 1.0} for b in BUCKETS}
    moves = delinquency_roll_rates(month_ends).groupBy("from_bucket", "to_bucket").agg(F.sum("loans").alias("loans")).collect()
    for start in {r["from_bucket"] for r in moves}:
        own = {r["to_bucket"]: r["loans"] for r in moves if r["from_bucket"] == start}
        rates[start] = {b: n / sum(own.values()) for b, n in own.items()}
    rows = month_rows(month_ends)
    newest = rows.agg(F.max("month_end")).first()[0]
    now = rows.filter(F.col("month_end") == F.lit(newest)).groupBy(past_due_bucket(F.col("days_past_due")).alias("bucket")).agg(
        F.count(F.lit(1)).cast("double").alias("loans"), F.coalesce(F.sum("principal_balance"), F.lit(0)).cast("double").alias("principal"))
    state = {b: (0.0, 0.0) for b in BUCKETS} | {r["bucket"]: (r["loans"], r["principal"]) for r in now.collect()}
    found = []
    for ahead in range(months + 1 if newest else 0):
        found += [(ahead, b, *state[b]) for b in BUCKETS]
        state = {b: tuple(sum(state[a][i] * rates[a].get(b, 0.0) for a in BUCKETS) for i in (0, 1)) for b in BUCKETS}
    projected = month_ends.sparkSession.createDataFrame(found, "months_ahead int, bucket string, loans double, principal_balance double")
    return projected.select("months_ahead", F.last_day(F.add_months(F.lit(newest).cast("date"), F.col("months_ahead"))).alias("month_end"),
                            "bucket", "loans", "principal_balance")


RECENT_MONTHS = (1, 3, 6, 12)


def history_features(rows: DataFrame, cutoff: dt.date) -> tuple[DataFrame, list[str]]:
    """Per loan current at `cutoff`: arrears, payments and reminders over the months up to it, and nothing later."""
    d = as_date(cutoff)
    past = rows.filter(F.col("month_end") <= d).withColumn("_ago", F.round(F.months_between(d, "month_end")))
    late = (F.col("days_past_due") > 0).cast("double")
    short = F.greatest(F.coalesce(F.col("amount_due") - F.col("amount_paid"), F.lit(0)).cast("double"), F.lit(0.0))
    aggregates = {
        "months": F.count(F.lit(1)).cast("double"),
        "worst_days": F.max("days_past_due").cast("double"),
        "share_late": F.avg(late),
        "since_late": F.coalesce(F.min(F.when(F.col("days_past_due") > 0, F.col("_ago"))), F.lit(36.0)),
        "log_balance": F.log1p(F.greatest(F.coalesce(F.max_by("principal_balance", "month_end").cast("double"), F.lit(0.0)), F.lit(0.0))),
    }
    for n in RECENT_MONTHS:
        near = F.col("_ago") < n
        aggregates[f"late_{n}"] = F.coalesce(F.sum(F.when(near, late)), F.lit(0.0))
        aggregates[f"short_{n}"] = F.log1p(F.coalesce(F.sum(F.when(near, short)), F.lit(0.0)))
        aggregates[f"reminders_{n}"] = F.coalesce(F.sum(F.when(near, F.col("reminders"))), F.lit(0)).cast("double")
    at_cutoff = F.max(F.when(F.col("month_end") == d, F.col("days_past_due"))).alias("_now")
    features = past.groupBy("loan_id").agg(at_cutoff, *[a.alias(name) for name, a in aggregates.items()])
    return features.filter("_now <= 0").drop("_now"), list(aggregates)


def arrears_forecast(
    month_ends: DataFrame, cutoff: dt.date, as_of: dt.date, held_out: Column | None = None
) -> tuple[DataFrame, float | None]:
    """Scores loans current at `cutoff` by how likely they fall into arrears by `as_of`.

    Features end at the cutoff. Outcomes are learned only from loans that are
    not `held_out` (by default every fifth hundred of ids). Returns one row
    per loan that has a later row, and the area under the ROC curve of the
    held-out ones, None unless both outcomes occur among them.
    """
    held = held_out if held_out is not None else F.floor(F.col("loan_id") / 100) % 5 == 0
    rows = month_rows(month_ends)
    features, names = history_features(rows, cutoff)
    after = rows.filter((F.col("month_end") > as_date(cutoff)) & (F.col("month_end") <= as_date(as_of)))
    outcome = after.groupBy("loan_id").agg((F.max("days_past_due") > 0).alias("fell_into_arrears"))
    data = features.join(outcome, "loan_id").withColumn("held_out", held)
    data = data.withColumn("label", F.col("fell_into_arrears").cast("double")).checkpoint()
    train = data.filter(~F.col("held_out"))
    columns = ["loan_id", "held_out", "fell_into_arrears"]
    if train.select("label").distinct().count() < 2:
        return data.select(*columns, F.lit(0.5).alias("risk_score")), None
    stages = [
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01),
    ]
    scored = Pipeline(stages=stages).fit(train).transform(data)
    test = scored.filter("held_out")
    auc = BinaryClassificationEvaluator().evaluate(test) if test.select("label").distinct().count() == 2 else None
    return scored.select(*columns, vector_to_array("probability")[1].alias("risk_score")), auc
