"""Poll replay, waterfall, rates, survival and typing errors against loops and hand-worked cases."""

import datetime as dt
import math
import random
import time
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loanfeed import jobs
from loanfeed.functions.scan import Scan, running, with_ranges
from loanfeed.operators.history import delinquency_projection
from loanfeed.operators.lifetime import first_default_survival, loan_effective_rates
from loanfeed.operators.pickup import movement_pickup
from loanfeed.operators.quality import identity_typo_pairs
from loanfeed.operators.waterfall import payment_waterfall
from tests.builders import frame, tables
from tests.conftest import data_dir

DAY = dt.date(2026, 6, 1)


def _at(hour, minute=0, second=0, day=1):
    return dt.datetime(2026, 6, day, hour, minute, second)


@pytest.mark.parametrize("how, loop", [("sum", sum), ("min", min), ("max", max)])
def test_running_aggregates_of_split_keys_equal_a_loop(spark, how, loop):
    rnd = random.Random(1)
    rows = [(k, i, rnd.randrange(-50, 50)) for k, n in ((1, 3000), (2, 5), (3, 700)) for i in range(n)]
    df = with_ranges(spark.createDataFrame(rows, "k int, i int, v long").repartition(5), "k", ["i"], split_rows=100)
    assert df.filter("k = 1").select("_range").distinct().count() > 10
    for backwards in (False, True):
        for before in (False, True):
            got = {(r["k"], r["i"]): r["x"] for r in running(df, "k", ["i"], x=Scan("v", how, backwards, before)).collect()}
            for k in (1, 2, 3):
                values = [v for key, _, v in rows if key == k]
                for i in range(0, len(values), 97):
                    seen = values[i + before :] if backwards else values[: i + 1 - before]
                    assert got[k, i] == (loop(seen) if seen else (0 if how == "sum" else None))


def test_polls_replayed_one_by_one_pick_up_the_same_movements(spark):
    rnd = random.Random(4)
    moves = []
    for i in range(1, 400):
        day = rnd.randint(1, 4)
        recorded = _at(rnd.randrange(24), rnd.randrange(60), rnd.randrange(60), min(4, max(1, day + rnd.choice([0, 0, 0, 1, -1]))))
        moves.append(dict(movement_id=i + rnd.randint(0, 30) * 1000, loan_id=i % 5, op_date=dt.date(2026, 6, day), recorded_at=recorded))
    runs = [dict(run_id=i, service_id=rnd.choice([1, 1, 2]), ts=_at(rnd.randrange(24), rnd.choice([0, 30]), 0, rnd.randint(1, 4)), outcome=rnd.choice(["success"] * 4 + ["failure"]))
            for i in range(150)]
    expected, cursor = {}, 0
    for poll in sorted((r for r in runs if r["service_id"] == 1 and r["outcome"] == "success" and 6 * 60 <= r["ts"].hour * 60 + r["ts"].minute < 23 * 60 + 1), key=lambda r: (r["ts"], r["run_id"])):
        seen = [m for m in moves if m["op_date"] == poll["ts"].date() and m["recorded_at"] <= poll["ts"]]
        for m in seen:
            if m["movement_id"] > cursor:
                assert m["movement_id"] not in expected
                expected[m["movement_id"]] = (poll["run_id"], poll["ts"], (poll["ts"] - m["recorded_at"]).total_seconds())
        cursor = max([cursor, *(m["movement_id"] for m in seen)])
    t = tables(spark, movements=moves, service_runs=runs)
    got = movement_pickup(t.movements, t.service_runs).collect()
    assert len(got) == len(moves) and 0 < len(expected) < len(moves)
    assert all((r["run_id"], r["picked_up_at"], r["wait_seconds"]) == expected.get(r["movement_id"], (None, None, None)) for r in got)


def _poured(lines, debts):
    """The waterfall of one loan by a stack of money, in whole amounts."""
    held, owing = [], 0
    for number, day, money in sorted(lines, key=lambda x: (x[1], x[0])):
        if money >= 0:
            settled = min(owing, money)
            owing -= settled
            held.append([number, day, money - settled])
        else:
            owing -= money
            while owing and held:
                taken = min(owing, held[-1][2])
                held[-1][2] -= taken
                owing -= taken
                if not held[-1][2]:
                    held.pop()
    out = []
    for number, due, debt in [*sorted(debts, key=lambda x: (x[1], x[0])), (None, None, math.inf)]:
        for line in held:
            paid = min(line[2], max(debt, 0))
            if paid:
                out.append((line[0], number, paid, None if due is None else (line[1] - due).days))
                line[2] -= paid
                debt -= paid
    return sorted(out, key=str)


@pytest.mark.parametrize("split_rows", [1_000_000, 32])
def test_waterfall_equals_a_loop_per_loan(spark, split_rows):
    rnd = random.Random(7)
    payments, installments, number = [], [], 0
    for loan in range(1, 30):
        for _ in range(400 if loan == 1 else rnd.randint(0, 12)):
            number += 1
            payments.append(dict(loan_id=loan, transaction_no=number, paid_date=DAY + dt.timedelta(rnd.randint(0, 40)), cap_ordinary=D(rnd.choice([0, 5, 10, 17, -5, -12])), int_late=D(rnd.randint(0, 2)) if rnd.random() < 0.5 else None))
        installments += [dict(loan_id=loan, installment_id=i, start_date=DAY, due_date=DAY + dt.timedelta(10 * (i // 2)), principal=D(rnd.choice([0, 8, 15, -3])), interest=D(1) if i % 3 else None) for i in range(1, 200 if loan == 1 else rnd.randint(1, 8))]
    t = tables(spark, payments=payments + payments[:20], installments=installments)
    got = defaultdict(list)
    for r in payment_waterfall(t.payments, t.installments, split_rows).collect():
        got[r["loan_id"]].append((r["transaction_no"], r["installment_id"], int(r["amount"]), r["days_late"]))
    for loan in range(1, 30):
        lines = [(p["transaction_no"], p["paid_date"], int(p["cap_ordinary"] + (p["int_late"] or 0))) for p in payments if p["loan_id"] == loan]
        debts = [(i["installment_id"], i["due_date"], int(i["principal"] + (i["interest"] or 0))) for i in installments if i["loan_id"] == loan]
        assert sorted(got[loan], key=str) == _poured(lines, debts)


def _worth(flows, rate):
    return sum(paid / (1 + rate / 100) ** (days / 365) for days, paid in flows)


def test_effective_rates_discount_to_the_amount_lent(spark):
    root = data_dir("sf0.01")
    flows, loans = defaultdict(list), {r["loan_id"]: r for r in spark.read.parquet(f"{root}/loans.parquet").collect()}
    for r in spark.read.parquet(f"{root}/installments.parquet").collect():
        if r["loan_id"] in loans:
            flows[r["loan_id"]].append(((r["due_date"] - loans[r["loan_id"]]["start_date"]).days, float((r["principal"] or 0) + (r["interest"] or 0))))
    solved = 0
    for r in jobs.loan_effective_rates(spark, root).collect():
        own, lent = flows[r["loan_id"]], float(loans[r["loan_id"]]["amount"])
        assert float(r["repaid_total"]) == pytest.approx(sum(p for _, p in own))
        regular = lent > 0 and sum(p for _, p in own) > 0 and all(p >= 0 for _, p in own) and all(d > 0 for d, p in own if p > 0)
        assert (r["effective_rate"] is not None) == regular
        if regular:
            solved += 1
            assert _worth(own, r["effective_rate"]) == pytest.approx(lent, abs=0.01)
    assert solved > 100


def test_effective_rates_of_odd_loans(spark):
    day = lambda n: DAY + dt.timedelta(n)
    loans = [dict(loan_id=i, start_date=DAY, amount=D(a), fixed_rate=D("1.50")) for i, a in enumerate(["100", "100", "100", "0", "100", "100", "100", "100", "1000000", "0.01"])]
    rows = [(0, 365, "110"), (1, 30, "50"), (1, 60, "50"), (2, 365, "50"), (3, 5, "9"), (4, 0, "110"), (5, 9, "-1"), (5, 20, "200"), (7, 1, "0.01"), (7, 3650, "0.02"), (8, 1, "1"), (8, 36500, "0.01"), (9, 1, "999999")]
    owed = [dict(loan_id=k, installment_id=i, start_date=DAY, due_date=day(n), principal=D(p)) for i, (k, n, p) in enumerate(rows)]
    t = tables(spark, loans=loans, installments=owed)
    got = {r["loan_id"]: r["effective_rate"] for r in loan_effective_rates(t.loans, t.installments).collect()}
    assert got[0] == pytest.approx(10) and got[1] == 0.0 and got[2] == pytest.approx(-50)
    assert [got[k] for k in (3, 4, 5, 6)] == [None] * 4
    assert _worth([(1, 0.01), (3650, 0.02)], got[7]) == pytest.approx(100, rel=1e-6) and -100 < got[7] < 0
    assert -100 <= got[8] < 0 and got[9] > 0


def test_effective_rates_take_time_in_proportion_to_the_schedule(spark):
    def solved(days):
        t = tables(spark, loans=[dict(loan_id=1, start_date=DAY, amount=D(days), fixed_rate=D(1))],
                   installments=[dict(loan_id=1, installment_id=i, start_date=DAY, due_date=DAY + dt.timedelta(i), principal=D("1.10")) for i in range(1, days + 1)])
        began = time.monotonic()
        rate = loan_effective_rates(t.loans, t.installments).collect()[0]["effective_rate"]
        assert _worth([(i, 1.1) for i in range(1, days + 1)], rate) == pytest.approx(days)
        return time.monotonic() - began

    solved(10)
    assert solved(2500) < 5 * solved(500) + 5


def test_survival_of_a_hand_worked_product(spark):
    as_of, start = dt.date(2026, 6, 30), dt.date(2026, 1, 1)
    rows = [dict(first_default_date=start + dt.timedelta(10), status="A"), dict(first_default_date=start + dt.timedelta(30), status="K"),
            dict(status="P", maturity_date=start + dt.timedelta(10)), dict(status=" c", maturity_date=start + dt.timedelta(20)),
            dict(product_id=2, status="V", first_default_date=dt.date(2027, 1, 1)), dict(product_id=2, status="V", first_default_date=dt.date(2025, 12, 1))]
    loans = frame(spark, "loans", [dict(loan_id=i, product_id=1, start_date=start, maturity_date=dt.date(2030, 1, 1), amount=D(1)) | r for i, r in enumerate(rows)])
    got = sorted(map(tuple, first_default_survival(loans, as_of).collect()))
    assert got == [(1, 10, 4, 1, 0.75), (1, 30, 1, 1, 0.0), (2, 0, 2, 1, 0.5)]


def test_projection_keeps_its_totals_and_follows_the_observed_moves(spark):
    ends = [dt.date(2026, 4, 30), dt.date(2026, 5, 31), dt.date(2026, 6, 30)]
    late = {1: [0, 0, 0], 2: [0, 10, 40], 3: [0, 0, 10], 4: [5, None, None]}
    rows = [dict(loan_id=k, month_end=e, days_past_due=d, principal_balance=D(100), amount_due=D(0), amount_paid=D(0)) for k, v in late.items() for e, d in zip(ends, v, strict=True) if d is not None]
    got = {(r["months_ahead"], r["bucket"]): r for r in delinquency_projection(frame(spark, "loan_month_ends", rows + rows[:2]), 3).collect()}
    assert len(got) == 24 and got[1, "current"]["month_end"] == dt.date(2026, 7, 31)
    for ahead in range(4):
        assert sum(r["loans"] for (a, _), r in got.items() if a == ahead) == pytest.approx(3)
        assert sum(r["principal_balance"] for (a, _), r in got.items() if a == ahead) == pytest.approx(300)
    # Of five moves from current, three stayed; of two from 1-30, one went on and one loan was gone.
    assert [got[1, b]["loans"] for b in ("current", "1-30", "31-60", "gone")] == pytest.approx([0.6, 0.4, 1.5, 0.5])
    assert delinquency_projection(frame(spark, "loan_month_ends", [])).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_typing_errors_equal_all_pairs(spark):
    rnd = random.Random(5)
    words = ["".join(rnd.choice("AB1") for _ in range(rnd.randint(0, 5))) for _ in range(90)]
    people = [dict(customer_id=i, tax_id=w if i % 7 else None, national_id=f" {w.lower()}\t" if i % 2 else "", external_person_id="É" + w[:2]) for i, w in enumerate(words)]
    expected = set()
    for column in ("tax_id", "national_id", "external_person_id"):
        known = [(p["customer_id"], (p[column] or "").strip().upper()) for p in people if (p[column] or "").strip()]
        expected |= {(column, i, j, a, b) for i, a in known for j, b in known if i < j and _one_edit(a, b)}
    got = [tuple(r) for r in identity_typo_pairs(frame(spark, "customers", people)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_balance_history_has_no_gaps(spark):
    history = jobs.balance_history(spark, data_dir("sf0.01"))
    periods = defaultdict(list)
    for r in history.filter(F.col("loan_id") % 3 == 0).collect():
        periods[r["loan_id"]].append((r["valid_to"], r["valid_from"], r["balance"]))
    assert max(map(len, periods.values())) > 5
    for rows in periods.values():
        rows.sort()
        assert rows[0][1] is None and rows[-1][0] == dt.date(2026, 6, 30)
        assert all(b[1] == a[0] + dt.timedelta(1) and a[2] != b[2] for a, b in zip(rows, rows[1:], strict=False))
