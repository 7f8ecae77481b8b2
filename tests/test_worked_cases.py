"""Hand-computed cases of the balance report, its building blocks and the feed around it."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from loanfeed.operators import aging, delinquency, dues, monitoring, payments, quality
from loanfeed.plans.incremental import select_loans
from loanfeed.plans.report import RECORD_COLUMNS, balance_record, balance_report, portfolio_balance_report
from tests.builders import tables

AS_OF = dt.date(2024, 3, 15)
GENERATED = dt.datetime(2024, 3, 15, 10, 30, 15, 123456)


def _loan(loan_id=1, **kw):
    base = dict(
        loan_id=loan_id, customer_id=7, product_id=1001, branch_id=3, credit_line_id=None, frequency_id="M",
        status="A", start_date=dt.date(2023, 10, 15), maturity_date=dt.date(2025, 10, 1), first_default_date=None,
        amount=D("12000.00"), fixed_rate=D("24.00"), cap_current=D("5000.00"), cap_late=D("100.00"),
        cap_overdue=D("200.00"), cap_not_payable=D("0.00"), int_accrued=D("10.00"), int_late=D("1.00"),
        int_overdue=D("2.00"), int_off_book=D("0.00"), pen_current=D("1.00"), pen_overdue=D("0.50"),
        pen_nonperforming=D("0.00"),
    )
    base.update(kw)
    return base


def _inst(n, due, status, outstanding, int_balance, accrued):
    return dict(
        loan_id=1, installment_id=n, status=status, start_date=due - dt.timedelta(days=30), due_date=due,
        payable_date=due, principal=D("1000.00"), interest=D("100.00"), accrued_to_date=D(accrued),
        cap_current=D(outstanding), cap_late=D("0.00"), cap_overdue=D("0.00"), cap_not_payable=D("0.00"),
        int_accrued=D(int_balance), int_late=D("0.00"), int_overdue=D("0.00"), int_off_book=D("0.00"),
    )


WORKED = [
    _inst(1, dt.date(2023, 11, 15), "B", "400.40", "100.00", "100.00"),
    _inst(2, dt.date(2024, 1, 15), "A", "500.50", "100.00", "100.00"),
    _inst(3, dt.date(2024, 2, 14), "A", "600.49", "100.00", "100.00"),
    _inst(4, dt.date(2024, 3, 5), "A", "700.00", "80.00", "80.00"),
    _inst(5, dt.date(2024, 3, 15), "V", "900.00", "50.00", "50.00"),
    _inst(6, dt.date(2024, 4, 15), "V", "1000.00", "10.05", "10.05"),
    _inst(7, dt.date(2025, 9, 30), "V", "1000.00", "0.00", "0.00"),
    _inst(8, dt.date(2025, 10, 1), "V", "1000.00", "0.00", "0.00"),
]
CODES = dict(
    products=[dict(product_id=1001, description="Personal loan"), dict(product_id=1007, description="Line")],
    frequencies=[dict(frequency_id="M", description="monthly "), dict(frequency_id="W", description="weekly")],
    customers=[dict(customer_id=7, tax_id="T7", national_id="N7", external_person_id="E7 ", account_no=70)],
)


def _record(spark, **rows):
    t = tables(spark, **{**CODES, **rows})
    return {r["PrestamoId"]: r.asDict() for r in portfolio_balance_report(t, AS_OF, GENERATED).collect()}


def test_worked_loan_record(spark):
    rec = _record(spark, loans=[_loan()], installments=WORKED)["1"]
    assert list(rec) == RECORD_COLUMNS and len(rec) == 68
    assert [rec[c] for c in ["VencidoCapital30Dias", "VencidoCapital60Dias", "VencidoCapital90Dias", "VencidoCapitalMas90Dias"]] == [
        D("1300.00"), D("501.00"), D("0.00"), D("400.00")]
    assert rec["PagoMes00"] == D("1932.00")
    assert rec["PagoMes01"] == D("1011.66")
    assert all(rec[f"PagoMes{k:02d}"] == D("0.00") for k in range(2, 18))
    assert rec["PagoMes18"] == D("1000.00")
    assert rec["DiasVencido"] == 121 and rec["PlazoMaximo"] == 717
    assert rec["FechaHoraDatos"] == "2024-03-15 10:30:15.000000"
    assert rec["NumeroPersonaElemento"] == "E7 " and rec["IdProducto"] == "1001" and rec["EstatusCuenta"] == "0001"
    assert rec["SaldoCuenta"] == D("5300.00") and rec["VencidoCapital"] == D("300.00")


def test_worked_loan_counters(spark):
    t = tables(spark, loans=[_loan()], installments=WORKED)
    row = delinquency.delinquency_status(t.loans, t.installments, AS_OF).first()
    assert (row["current_installment"], row["installments_in_arrears"], row["days_past_due"]) == (5, 4, 121)


def test_band_edges_and_rounding(spark):
    t = tables(spark, installments=WORKED)
    aged = aging.installment_aging(t.installments, AS_OF)
    bands = {(r["band_id"]): r["outstanding_principal"] for r in aging.aging_by_band(aged).collect()}
    assert bands == {1: D("1300.00"), 2: D("501.00"), 4: D("400.00")}
    cents = aging.aging_pivot_cents(aged).first()
    assert (cents["VDO30"], cents["VDO60"], cents["VDOM90"]) == (D("1300.49"), D("500.50"), D("400.40"))


def test_due_today_gets_scheduled_principal_and_full_interest(spark):
    t = tables(spark, installments=WORKED)
    d = {r["installment_id"]: r for r in dues.installment_dues(t.installments, AS_OF).collect()}
    assert (d[5]["principal_due"], d[5]["interest_due"]) == (D("1000.00"), D("100.00"))
    assert (d[6]["principal_due"], d[6]["interest_due"]) == (D("1000.00"), D("10.05"))
    assert (d[4]["principal_due"], d[4]["interest_due"]) == (D("700.00"), D("100.00"))


def test_future_interest_is_projected_on_request(spark):
    future = _inst(1, dt.date(2024, 6, 1), "A", "0.00", "10.05", "0.00")
    t = tables(spark, installments=[future])
    kept, projected = (dues.installment_dues(t.installments, AS_OF, p).first()["interest_due"] for p in (False, True))
    assert kept == D("10.05") and projected == kept + future["interest"]


def test_month_spine_leap_february(spark):
    rows = dues.month_spine(spark, dt.date(2024, 1, 31)).orderBy("month_offset").collect()
    assert len(rows) == 19 and rows[0]["label"] == "PAGOMES00" and rows[18]["label"] == "PAGOMES18"
    assert (rows[1]["month_start"], rows[1]["month_end"]) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_loan_without_installments_or_payments(spark):
    rec = _record(spark, loans=[_loan()])["1"]
    assert rec["DiasVencido"] == 0
    assert all(rec[f"PagoMes{k:02d}"] == 0 for k in range(19))
    assert rec["VencidoCapital30Dias"] == 0
    assert rec["FechaUltimoPagoCapital"] == rec["FechaUltimoPagoInteres"] == dt.date(2023, 10, 15)


def _pay(day, cap="0.00", interest="0.00", txn=1, loan_id=1, cap_late="0.00"):
    return dict(loan_id=loan_id, installment_id=1, paid_date=day, cap_ordinary=D(cap), cap_late=D(cap_late),
                cap_overdue=D("0.00"), int_ordinary=D(interest), int_late=D("0.00"), int_overdue=D("0.00"),
                transaction_no=txn)


def test_interest_only_payments_fall_back_to_start(spark):
    p = [_pay(dt.date(2024, 1, 10), interest="5.00", txn=1), _pay(dt.date(2024, 2, 10), interest="6.00", txn=2)]
    t = tables(spark, loans=[_loan()], payments=p)
    row = payments.last_payment_dates(t.loans, t.payments).first()
    assert row["last_principal_payment_date"] == row["last_interest_payment_date"] == dt.date(2023, 10, 15)
    ind = payments.last_payment_dates(t.loans, t.payments, independent_dates=True).first()
    assert ind["last_interest_payment_date"] == dt.date(2024, 2, 10)
    only = payments.interest_only_payment_loans(t.loans, t.payments).first()
    assert (only["interest_lines"], only["last_interest_date"]) == (2, dt.date(2024, 2, 10))


def test_two_principal_payments_on_latest_day_give_one_row(spark):
    day = dt.date(2024, 3, 1)
    p = [_pay(day, cap="10.00", txn=1), _pay(day, cap="20.00", interest="1.00", txn=2), _pay(dt.date(2024, 2, 1), cap="5.00", txn=3)]
    t = tables(spark, loans=[_loan()], payments=p)
    rows = payments.last_payment_dates(t.loans, t.payments).collect()
    assert len(rows) == 1 and rows[0]["last_principal_payment_date"] == day == rows[0]["last_interest_payment_date"]


def test_reversal_counts_ordinary_principal_twice(spark):
    # cap_ordinary 10 + 10 + cap_late -15 > 0 counts as a principal line; with ordinary once it would not.
    p = [_pay(dt.date(2024, 3, 1), cap="10.00", cap_late="-15.00", txn=1)]
    t = tables(spark, loans=[_loan()], payments=p)
    assert payments.last_payment_dates(t.loans, t.payments).first()["last_principal_payment_date"] == dt.date(2024, 3, 1)


def test_unknown_codes_and_missing_customer_are_excluded(spark):
    loans = [
        _loan(1),
        _loan(2, product_id=1013),
        _loan(3, frequency_id=" q"),
        _loan(4, frequency_id=None),
        _loan(5, customer_id=99),
        _loan(6, frequency_id=" m "),
    ]
    recs = _record(spark, loans=loans)
    assert sorted(recs) == ["1", "6"]
    t = tables(spark, loans=loans, **CODES)
    reasons = {r["loan_id"]: r["reason"] for r in quality.report_exclusions(t.loans, t.products, t.frequencies, t.customers).collect()}
    assert reasons == {2: "unknown_product", 3: "unknown_frequency", 4: "unknown_frequency", 5: "missing_customer"}


def test_credit_line_and_null_balance_part(spark):
    lines = [dict(credit_line_id=50, customer_id=7, authorized=D("9000.00"), available=D("-5.00"))]
    recs = _record(spark, loans=[_loan(1, cap_late=None), _loan(2, credit_line_id=50), _loan(3, credit_line_id=51)],
                   credit_lines=lines)
    assert recs["1"]["SaldoCuenta"] is None and recs["1"]["VencidoCapital"] == 0
    assert recs["1"]["LimiteCredito"] == D("12000.00")
    assert recs["2"]["LimiteCredito"] == D("9000.00")
    assert recs["3"]["LimiteCredito"] == D("12000.00")


def test_status_codes_and_written_off_loans_by_mode(spark):
    loans = [_loan(1, status="v "), _loan(2, status="K"), _loan(3, status="p"), _loan(4, status="c")]
    movements = [dict(movement_id=i, loan_id=l, op_date=AS_OF, recorded_at=dt.datetime(2024, 3, 15, 9))
                 for i, l in [(1, 2), (2, 3), (3, 4)]]
    t = tables(spark, loans=loans, movements=movements, **CODES)
    open_ids = {r["PrestamoId"] for r in portfolio_balance_report(t, AS_OF, GENERATED).collect()}
    assert open_ids == {"1"}
    scope = select_loans(t, "T", 0, AS_OF)
    codes = {r["PrestamoId"]: r["EstatusCuenta"] for r in portfolio_balance_report(t, AS_OF, GENERATED, scope=scope).collect()}
    assert codes == {"2": "0001", "3": "0002", "4": "0008"}
    assert select_loans(t, "C", 7, AS_OF).count() == 1
    assert select_loans(t, "R", 2, AS_OF).count() == 0
    assert select_loans(t, "T", 5, AS_OF).count() == 0


def test_scoped_report_equals_full_report_filtered(spark):
    loans = [_loan(1), _loan(2, status="B"), _loan(3, status="V")]
    inst = WORKED + [dict(w, loan_id=2) for w in WORKED[:4]]
    t = tables(spark, loans=loans, installments=inst, **CODES)
    full = balance_report(t, AS_OF).filter(F.col("loan_id").isin(1, 2))
    scope = spark.createDataFrame([(1,), (2,)], "loan_id long")
    scoped = balance_report(t, AS_OF, scope=scope)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, scoped.collect()))


def test_sixty_one_failures_alert_pattern(spark):
    start = dt.datetime(2026, 6, 1, 0, 0)
    rows = [(i, 1, start + dt.timedelta(minutes=3 * i), "failure") for i in range(61)]
    runs = spark.createDataFrame(rows, "run_id long, service_id long, ts timestamp_ntz, outcome string")
    alerts = monitoring.failure_alerts(monitoring.failure_streaks(runs)).orderBy("failure_count").collect()
    assert [a["failure_count"] for a in alerts] == list(range(1, 10)) + [20, 40, 60]
    timed = {a["failure_count"]: a["elapsed_seconds"] for a in alerts if a["elapsed_seconds"] is not None}
    assert timed == {20: 19 * 180.0, 40: 39 * 180.0, 60: 59 * 180.0}


def test_active_hours_to_the_minute(spark):
    day = dt.datetime(2026, 6, 3)
    times = [(5, 59), (6, 0), (23, 0), (23, 1)]
    rows = [(i, 1, day.replace(hour=h, minute=m, second=30, microsecond=500000), "success") for i, (h, m) in enumerate(times)]
    runs = spark.createDataFrame(rows, "run_id long, service_id long, ts timestamp_ntz, outcome string")
    flags = [r["active"] for r in monitoring.active_hour_ticks(runs).orderBy("run_id").collect()]
    assert flags == [False, True, True, False]
