"""Closing a month, the credit bureau's file and exposure by person: hand-worked cases."""

import datetime as dt
from decimal import Decimal as D

from loanfeed import jobs
from loanfeed.operators.exposure import obligor_exposure
from loanfeed.operators.month_close import credit_bureau_report, history_after_close, loans_at_month_end
from loanfeed.operators.quality import customer_identity_clusters
from tests.builders import tables
from tests.compare import diff_frames
from tests.conftest import data_dir

FEB = dt.date(2024, 2, 29)
JAN = dt.date(2024, 1, 31)


def _loan(loan_id, **values):
    parts = dict(cap_current=D(100), cap_late=D(0), cap_overdue=D(20), cap_not_payable=D(0))
    return dict(loan_id=loan_id, customer_id=loan_id, status="V", start_date=JAN) | parts | values


def test_a_closed_month_holds_live_loans_with_what_fell_due_and_was_paid(spark):
    t = tables(
        spark,
        loans=[_loan(1, status=" b "), _loan(2, status="K", cap_late=None), _loan(3, status="P"), _loan(4, status=None),
               _loan(5, start_date=dt.date(2024, 3, 1)), _loan(6, status="i"), _loan(7, start_date=FEB)],
        installments=[
            dict(loan_id=1, installment_id=1, status="B", due_date=dt.date(2024, 1, 30), principal=D(10), interest=D(1)),
            dict(loan_id=1, installment_id=2, status="c", due_date=dt.date(2024, 2, 1), principal=D(10), interest=None),
            dict(loan_id=1, installment_id=3, status="V", due_date=FEB, principal=D("10.25"), interest=D("0.50")),
            dict(loan_id=1, installment_id=4, status="V", due_date=dt.date(2024, 3, 1), principal=D(10), interest=D(1)),
            dict(loan_id=7, installment_id=1, status="A", due_date=dt.date(2024, 3, 9), principal=D(5), interest=D(1)),
        ],
        payments=[dict(loan_id=1, transaction_no=8, paid_date=FEB, cap_ordinary=D(7), int_late=None, int_ordinary=D(2))] * 2
        + [dict(loan_id=1, transaction_no=9, paid_date=dt.date(2024, 2, 1), cap_overdue=D(-3)),
           dict(loan_id=1, transaction_no=10, paid_date=JAN, cap_overdue=D(50))],
    )
    closed = loans_at_month_end(t.loans, t.installments, t.payments, FEB)
    assert sorted(tuple(r) for r in closed.collect()) == [
        (1, FEB, 30, D("120.00"), D("20.75"), D("6.00"), None),
        (2, FEB, 0, None, D(0), D(0), None),
        (7, FEB, 0, D("120.00"), D(0), D(0), None),
    ]


def test_closing_replaces_only_its_own_month(spark):
    row = dict(days_past_due=3, principal_balance=D(9), amount_due=D(1), amount_paid=D(0), reminders=2)
    t = tables(spark, loans=[_loan(1)], loan_month_ends=[dict(loan_id=1, month_end=JAN, **row)] * 2 + [dict(loan_id=n, month_end=FEB, **row) for n in (1, 2)])
    closed = loans_at_month_end(t.loans, t.installments, t.payments, FEB)
    after = history_after_close(t.loan_month_ends, closed, FEB)
    assert sorted((r["loan_id"], r["month_end"], r["days_past_due"], r["reminders"]) for r in after.collect()) == [(1, JAN, 3, 2), (1, FEB, 0, None)]
    assert history_after_close(t.loan_month_ends, closed.limit(0), FEB).count() == 1


def test_a_second_close_of_the_stored_history_changes_nothing(spark, scratch):
    root = data_dir("odd")
    once = jobs.month_end_history_run(spark, root, target=f"{scratch}/first")
    again = jobs.month_end_history_run(spark, root, last=f"{scratch}/first", target=f"{scratch}/second")
    assert once.schema == again.schema and diff_frames(once, again) is None


def test_bureau_records_carry_two_years_and_say_what_they_lack(spark):
    def late(loan_id, month_end, days):
        return dict(loan_id=loan_id, month_end=month_end, days_past_due=days, principal_balance=D(days + 50))

    months = [late(1, FEB, 0), late(1, FEB, 0), late(1, JAN, 30), late(1, dt.date(2023, 12, 31), 31), late(1, dt.date(2023, 11, 30), 90),
              late(1, dt.date(2023, 9, 30), 91), late(1, dt.date(2022, 4, 30), 61), late(1, dt.date(2022, 3, 31), 60), late(1, dt.date(2022, 2, 28), 999),
              late(2, FEB, 5), late(3, FEB, 5), late(4, FEB, -2), late(5, JAN, 7), late(1, dt.date(2024, 3, 31), 999)]
    t = tables(
        spark,
        loan_month_ends=months,
        loans=[_loan(1), _loan(2), _loan(3), _loan(5)],
        customers=[dict(customer_id=1, tax_id=" ab1\t", national_id=" "), dict(customer_id=2, tax_id="", national_id=None)],
    )
    report = credit_bureau_report(t.loan_month_ends, t.loans, t.customers, FEB)
    got = {r["loan_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: ("AB1", None, 0, D(50), "0123-4" + "-" * 16 + "32", 91, None),
        2: (None, None, 5, D(55), "1" + "-" * 23, 5, "no identity"),
        3: (None, None, 5, D(55), "1" + "-" * 23, 5, "no customer"),
        4: (None, None, -2, D(48), "0" + "-" * 23, -2, "no loan"),
    }


def test_the_bureau_file_keeps_rejected_records_apart(spark, scratch):
    every = jobs.credit_bureau_report(spark, data_dir("sf0.01"), target=scratch + "/june")
    usable, rejected = (spark.read.parquet(f"{scratch}/june/usable={flag}") for flag in ("true", "false"))
    assert usable.filter("rejected IS NOT NULL").isEmpty() and rejected.filter("rejected IS NULL").isEmpty()
    assert usable.count() > 0 and rejected.count() > 0 and usable.count() + rejected.count() == every.count()
    nothing = jobs.credit_bureau_report(spark, data_dir("sf0.01"), dt.date(1999, 1, 31))
    assert nothing.columns == every.columns and nothing.collect() == []


def test_exposure_adds_up_over_all_records_of_a_person(spark):
    t = tables(
        spark,
        customers=[dict(customer_id=1, tax_id="x1"), dict(customer_id=2, tax_id=" X1 ", national_id="n"), dict(customer_id=3, national_id="N\t"),
                   dict(customer_id=4), dict(customer_id=5)],
        loans=[_loan(1, customer_id=2), _loan(2, customer_id=3, cap_late=None), _loan(3, customer_id=3, status="k"), _loan(4, customer_id=9), _loan(5, customer_id=5, status=None)],
        credit_lines=[dict(credit_line_id=1, customer_id=1, available=D(60)), dict(credit_line_id=2, customer_id=3, available=D(-500)),
                      dict(credit_line_id=3, customer_id=4, available=None)],
    )
    got = obligor_exposure(t.loans, t.credit_lines, customer_identity_clusters(t.customers)).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 3, 2, D(240), D(60), D(300), 300 / 420),
        (4, 1, 0, D(0), D(0), D(0), 0.0),
        (9, 1, 1, D(120), D(0), D(120), 120 / 420),
    ]
    worthless = obligor_exposure(t.loans.limit(0), t.credit_lines.filter("credit_line_id > 1"), customer_identity_clusters(t.customers))
    assert {r["share"] for r in worthless.collect()} == {None}
