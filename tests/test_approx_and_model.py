"""Approximate aggregates within their stated error, and the arrears model on held-out loans."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from loanfeed import jobs
from loanfeed.operators import risk
from loanfeed.plans.report import portfolio_balance_report
from loanfeed.sources.ledger import Ledger
from tests.builders import frame
from tests.conftest import data_dir


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo, hi = (q - 0.01) * n, (q + 0.01) * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(lo - 1 <= r <= hi + 1 for r in ranks)


def test_days_past_due_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    c = jobs.Context(spark, root)
    recs = portfolio_balance_report(c.ledger, c.as_of, dt.datetime(2026, 6, 30), options=c.options)
    values = {}
    for r in recs.select("NumeroTienda", "DiasVencido").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_days_past_due_quantiles(spark, root).collect():
        vals = values[row["branch_id"]]
        assert row["loans"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, row[col]), (row, q)


def test_latency_percentiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    responses = Ledger(spark, root).delivery_responses
    groups = {}
    for r in responses.select("end_point", F.to_date("finished_at"), "elapsed_ms").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for row in jobs.approx_delivery_latency_percentiles(spark, root).collect():
        vals = groups[(row["end_point"], row["day"])]
        timed = [v for v in vals if v is not None]
        assert row["responses"] == len(vals) and row["timed"] == len(timed)
        if not timed:
            assert row["p50"] is None
            continue
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(timed, q, row[col])


def test_changed_loans_estimate_within_three_percent(spark):
    root = data_dir("sf0.1")
    exact = {r[0]: (r[1], r[2]) for r in Ledger(spark, root).movements.groupBy("op_date").agg(
        F.count(F.lit(1)), F.count_distinct("loan_id")).collect()}
    for row in jobs.approx_changed_loans_per_day(spark, root).collect():
        n, d = exact[row["op_date"]]
        assert row["movements"] == n
        assert abs(row["distinct_loans"] - d) <= 0.03 * d


def test_arrears_model_learns_a_planted_signal(spark):
    # Made-up loans: those that paid late before are the ones now in arrears, with noise.
    rnd = random.Random(11)
    loans, inst, pays = [], [], []
    for i in range(1, 801):
        late = rnd.random() < 0.4
        arrears = (rnd.random() < 0.8) if late else (rnd.random() < 0.1)
        status = rnd.choice(["A", "B"]) if arrears else "V"
        loans.append(dict(loan_id=i, customer_id=i, product_id=1001, branch_id=1, status=status,
                          start_date=dt.date(2025, 1, 1), maturity_date=dt.date(2026, 12, 1),
                          amount=D(rnd.randint(1000, 9000)), fixed_rate=D("20.00")))
        for n in range(1, 7):
            due = dt.date(2025, n + 1, 5)
            inst.append(dict(loan_id=i, installment_id=n, status="P", start_date=due, due_date=due, payable_date=due,
                             principal=D("100.00")))
            delay = rnd.randint(10, 40) if late else rnd.randint(-3, 0)
            pays.append(dict(loan_id=i, installment_id=n, paid_date=due + dt.timedelta(days=delay),
                             cap_ordinary=D("100.00"), cap_late=D("0.00"), cap_overdue=D("0.00"),
                             int_ordinary=D("5.00"), int_late=D("0.00"), int_overdue=D("0.00"),
                             transaction_no=i * 10 + n))
    # Loan 801 was late before the cutoff already, so it is no example of falling late.
    cutoff = dt.date(2025, 6, 1)
    loans.append(loans[0] | dict(loan_id=801, status="A"))
    inst.append(inst[0] | dict(loan_id=801, status="A"))
    tables = frame(spark, "loans", loans), frame(spark, "installments", inst)
    feats = risk.loan_features(*tables, frame(spark, "payments", pays), cutoff)
    # What is paid after the cutoff, and how installments stand today, leaves the features unchanged.
    known = [p for p in pays if p["paid_date"] <= cutoff]
    today = frame(spark, "installments", [i | dict(status="A") for i in inst])
    assert sorted(feats.collect()) == sorted(risk.loan_features(tables[0], today, frame(spark, "payments", known), cutoff).collect())
    data = risk.labelled(feats, tables[1], cutoff)
    assert data.count() == 800
    model = risk.train_arrears_model(data, holdout=0.3)
    assert model.holdout_auc is not None and model.holdout_auc > 0.8
    scored = risk.score_current_loans(model, feats)
    assert scored.count() == sum(1 for l in loans if l["status"] == "V")
    assert scored.filter((F.col("arrears_probability") < 0) | (F.col("arrears_probability") > 1)).count() == 0
