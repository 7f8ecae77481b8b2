"""The arrears forecast looks at nothing after its cutoff; enquiries agree with the jobs their figures come from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanfeed import jobs
from loanfeed.operators import history
from loanfeed.plans.incremental import select_loans
from loanfeed.sources.ledger import Ledger
from tests.conftest import data_dir

CUTOFF, AS_OF = dt.date(2026, 3, 31), dt.date(2026, 6, 30)


def test_forecast_finds_arrears_of_loans_it_never_learned_from(spark):
    rows = Ledger(spark, data_dir("sf0.1")).loan_month_ends
    scores, auc = history.arrears_forecast(rows, CUTOFF, AS_OF)
    assert auc > 0.75
    assert scores.filter("risk_score IS NULL OR risk_score NOT BETWEEN 0 AND 1").isEmpty()


def test_later_rows_of_held_out_loans_change_no_score(spark):
    rows = Ledger(spark, data_dir("sf0.01")).loan_month_ends
    later = (F.floor(F.col("loan_id") / 100) % 5 == 0) & (F.col("month_end") > F.lit(CUTOFF))
    changed = rows.withColumn("days_past_due", F.when(later, 500 - F.col("days_past_due")).otherwise(F.col("days_past_due")).cast("int"))
    a, b = ({r["loan_id"]: r["risk_score"] for r in history.arrears_forecast(x, CUTOFF, AS_OF)[0].collect()} for x in (rows, changed))
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], abs=1e-9) for k in a)


@pytest.mark.parametrize("mode", ["C", "R", "T"])
def test_enquiry_figures_agree_with_their_jobs(spark, mode):
    root = data_dir("sf0.01")
    led = Ledger(spark, root)
    number = 0
    if mode == "C":
        number = led.loans.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()[0]
    if mode == "R":
        number = jobs.loan_profile(spark, root).join(select_loans(led, "C", 1999901, AS_OF), "loan_id").first()["loan_id"]
    got = {r["loan_id"]: r for r in jobs.balance_enquiry(spark, root, mode, number).collect()}
    profile = jobs.loan_profile(spark, root).join(select_loans(led, mode, number, AS_OF), "loan_id").join(led.customers.select("customer_id"), "customer_id", "left_semi")
    expected = profile.join(jobs.delinquency_status(spark, root).select("loan_id", "days_past_due"), "loan_id").join(
        jobs.dues_pivot(spark, root).select("loan_id", "PAGOMES00"), "loan_id", "left").collect()
    assert got.keys() == {r["loan_id"] for r in expected} and got
    for r in expected:
        g = got[r["loan_id"]]
        assert (g["customer_id"], g["credit_limit"], g["principal_balance"], g["overdue_principal"], g["days_past_due"], g["due_this_month"]) == (
            r["customer_id"], r["credit_limit"], r["principal_balance"], r["overdue_principal"] or 0, r["days_past_due"], r["PAGOMES00"] or 0)


def test_enquiry_selects_nothing_for_an_unknown_mode_with_a_number(spark):
    assert jobs.balance_enquiry(spark, data_dir("sf0.01"), "X", 5).collect() == []
