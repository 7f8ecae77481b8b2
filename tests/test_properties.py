"""Properties over generated ledgers (made up for the tests, with dirty codes and nulls)."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanfeed.functions.columns import is_open_loan
from loanfeed.operators import aging, delivery, movements
from loanfeed.plans.report import portfolio_balance_report
from tests.builders import frame, tables

AS_OF = dt.date(2026, 6, 30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

money = st.one_of(st.none(), st.integers(-5_000, 500_000).map(lambda c: D(c) / 100))
status = st.sampled_from(["P", "V", "A", "B", "C", " a", "v ", None])


@st.composite
def installment_rows(draw):
    rows = []
    for loan in range(1, draw(st.integers(1, 6)) + 1):
        for n in range(1, draw(st.integers(1, 8)) + 1):
            due = AS_OF + dt.timedelta(days=draw(st.integers(-400, 400)))
            payable = None if draw(st.integers(0, 9)) == 0 else due + dt.timedelta(days=draw(st.integers(0, 3)))
            rows.append(dict(loan_id=loan, installment_id=n, status=draw(status), start_date=due - dt.timedelta(days=30),
                             due_date=due, payable_date=payable, principal=D("100.00"), interest=D("5.00"),
                             accrued_to_date=D("1.00"), cap_current=draw(money), cap_late=D("0.00"),
                             cap_overdue=draw(money), cap_not_payable=D("0.00"), int_accrued=D("1.00"),
                             int_late=D("0.00"), int_overdue=D("0.00"), int_off_book=D("0.00")))
    return rows


@SETTINGS
@given(installment_rows())
def test_unrounded_bands_sum_to_aged_principal(spark, rows):
    inst = frame(spark, "installments", rows)
    aged = aging.installment_aging(inst, AS_OF)
    cents = {r["loan_id"]: r["VDO30"] + r["VDO60"] + r["VDO90"] + r["VDOM90"]
             for r in aging.aging_pivot_cents(aged).collect()}
    expected = {}
    for r in rows:
        if r["payable_date"] is not None and r["payable_date"] < AS_OF:
            parts = [r["cap_current"], r["cap_late"], r["cap_overdue"], r["cap_not_payable"]]
            expected.setdefault(r["loan_id"], D("0.00"))
            if None not in parts:
                expected[r["loan_id"]] += sum(parts)
    assert cents == expected
    rounded = {r["loan_id"]: r for r in aging.aging_pivot(aged).collect()}
    for loan, r in rounded.items():
        total = r["VDO30"] + r["VDO60"] + r["VDO90"] + r["VDOM90"]
        assert abs(total - cents[loan]) <= D("2.00")


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(-2, 1)), min_size=1, max_size=40),
       st.lists(st.integers(0, 60), min_size=1, max_size=4))
def test_any_split_of_the_log_covers_the_same_loans(spark, moves, cuts):
    rows = [dict(movement_id=i + 1, loan_id=loan, op_date=AS_OF + dt.timedelta(days=day),
                 recorded_at=dt.datetime(2026, 6, 30, 9)) for i, (loan, day) in enumerate(moves)]
    log = frame(spark, "movements", rows)
    whole = {r["loan_id"] for r in movements.changed_loans(log, AS_OF).collect()}
    bounds = [0, *sorted(set(cuts)), len(rows) + 1]
    pieces = set()
    for lo, hi in zip(bounds, bounds[1:]):
        pieces |= {r["loan_id"] for r in movements.changed_loans(log, AS_OF, cursor=lo, high_water=hi).collect()}
    assert pieces == whole


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.booleans(), st.integers(0, 3)), min_size=1, max_size=30))
def test_succeeded_plus_failed_is_processed(spark, replies):
    rows = [dict(run_id=run, finished_at=dt.datetime(2026, 6, 30, 9, 0, sec), object_key=i % 5,
                 original_request="{}", end_point=delivery.FEED_ENDPOINT, status_code=200 if ok else 500,
                 reason="OK" if ok else "Task Exception", text="", message="", ok=ok, elapsed_ms=None)
            for i, (run, ok, sec) in enumerate(replies)]
    rows += rows[:3]  # exact repeats count once
    responses = frame(spark, "delivery_responses", rows)
    runs = frame(spark, "service_runs", [dict(run_id=r, service_id=1, ts=dt.datetime(2026, 6, 30, 8), outcome="success")
                                         for r in range(1, 5)])
    for r in delivery.delivery_summary(responses, runs).collect():
        assert r["succeeded"] + r["failed"] == r["processed"]
        assert r["run_seconds"] is not None and r["run_seconds"] >= 3600


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["V", "A", "b ", "P", "K", "c", None]),
                          st.sampled_from([1001, 1007, 1013]), st.sampled_from(["M", " w", "Q", None]),
                          st.sampled_from([7, 8])), min_size=1, max_size=12))
def test_one_record_per_eligible_loan(spark, loans):
    rows = [dict(loan_id=i + 1, customer_id=cust, product_id=prod, branch_id=1, frequency_id=freq, status=stat,
                 start_date=dt.date(2025, 1, 1), maturity_date=dt.date(2027, 1, 1), amount=D("100.00"))
            for i, (stat, prod, freq, cust) in enumerate(loans)]
    t = tables(spark, loans=rows, products=[dict(product_id=1001, description="a"), dict(product_id=1007, description="b")],
               frequencies=[dict(frequency_id="M", description="m"), dict(frequency_id="W", description="w")],
               customers=[dict(customer_id=7)])
    ids = [int(r["PrestamoId"]) for r in portfolio_balance_report(t, AS_OF, dt.datetime(2026, 6, 30)).collect()]
    eligible = {
        r["loan_id"] for r in rows
        if r["status"] is not None and r["status"].strip().upper() not in ("P", "C", "K")
        and r["product_id"] in (1001, 1007) and r["frequency_id"] is not None
        and r["frequency_id"].strip().upper() in ("M", "W") and r["customer_id"] == 7
    }
    assert sorted(ids) == sorted(eligible)
    assert t.loans.filter(is_open_loan(F.col("status"))).count() >= len(ids)
