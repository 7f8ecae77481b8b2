"""The streaming feed holds loans while the day close runs and sends them with the next open batch."""

import datetime as dt
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from loanfeed import jobs
from loanfeed.operators.delivery import FEED_ENDPOINT
from loanfeed.plans.report import portfolio_balance_report
from loanfeed.sources.ledger import Ledger
from loanfeed.sources.schemas import SCHEMAS
from loanfeed.streaming.balance_updates import current_balances, delivered_responses, start_balance_updates
from loanfeed.streaming.sink import file_stream
from tests.conftest import data_dir
from tests.test_delivery import FakeEndpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEDGER_TABLES = ["loans", "installments", "payments", "customers", "credit_lines", "products", "frequencies"]


def _params(spark, root, flag):
    base = Ledger(spark, data_dir("sf0.001")).ledger_params
    rows = base.withColumn("value", F.when(F.col("key") == "day_close_running", F.lit(flag)).otherwise(F.col("value")))
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "ledger_params.parquet"))


def test_closed_day_keeps_loans_pending_until_open(spark, scratch):
    source = Ledger(spark, data_dir("sf0.001"))
    root = os.path.join(scratch, "ledger")
    for t in LEDGER_TABLES:
        source.table(t).write.parquet(os.path.join(root, f"{t}.parquet"))
    _params(spark, root, "S")
    movements = source.movements
    first, cut = movements.approxQuantile("movement_id", [0.25, 0.5], 0.0)
    inbox = os.path.join(scratch, "inbox")
    # Two batches arrive while the day close runs; the second must carry the first one's loans.
    movements.filter(F.col("movement_id") <= first).coalesce(1).write.parquet(os.path.join(inbox, "part001"))
    movements.filter((F.col("movement_id") > first) & (F.col("movement_id") <= cut)).coalesce(1).write.parquet(
        os.path.join(inbox, "part002")
    )
    state, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")

    noon = dt.datetime(2026, 6, 30, 12)

    def run(now=noon):
        stream = file_stream(spark, inbox, "part*/*.parquet", SCHEMAS["movements"], max_files_per_trigger=1)
        q = start_balance_updates(stream, lambda: Ledger(spark, root), state, cp, FakeEndpoint(), concurrency=2,
                                  trigger={"availableNow": True}, clock=lambda: now)
        q.awaitTermination()
        assert q.exception() is None

    def sent():
        return [r["object_key"] for r in delivered_responses(spark, state).filter(F.col("end_point") == FEED_ENDPOINT).collect()]

    def reported(moves):
        records = portfolio_balance_report(Ledger(spark, root), noon.date(), noon, scope=moves.select("loan_id").distinct())
        return sorted(int(r["PrestamoId"]) for r in records.collect())

    run()
    assert sent() == [] and current_balances(spark, state, movements).count() == 0
    batches = sorted(int(x.split("=")[1]) for x in os.listdir(os.path.join(state, "pending")))
    held = spark.read.parquet(os.path.join(state, "pending", f"batch_id={batches[-1]}")).select("loan_id")
    early = movements.filter(F.col("movement_id") <= cut)
    assert len(batches) >= 2 and sorted(r[0] for r in held.collect()) == sorted(r[0] for r in early.select("loan_id").distinct().collect())
    # The day close ends at night: nothing is sent before the morning, when the clock alone lets the held loans go.
    _params(spark, root, "N")
    run(dt.datetime(2026, 6, 30, 23, 1))
    assert sent() == []
    run()
    assert sorted(sent()) == reported(early)
    movements.filter(F.col("movement_id") > cut).coalesce(1).write.parquet(os.path.join(inbox, "part003"))
    run()
    run()  # nothing new: nothing is sent again
    assert sorted(sent()) == sorted(reported(early) + reported(movements.filter(F.col("movement_id") > cut)))
    balances = {r["loan_id"]: r for r in current_balances(spark, state, movements).collect()}
    newest = {r["loan_id"]: r["m"] for r in movements.groupBy("loan_id").agg(F.max("movement_id").alias("m")).collect()}
    accepted = {k for k in sent() if k % 10 > 2}
    assert balances.keys() == accepted and all(r["last_movement_id"] == newest[k] for k, r in balances.items())
    profile = {r["loan_id"]: r for r in jobs.loan_profile(spark, data_dir("sf0.001")).collect()}
    assert all((r["principal_balance"], r["credit_limit"]) == (profile[k]["principal_balance"], profile[k]["credit_limit"]) for k, r in balances.items())
