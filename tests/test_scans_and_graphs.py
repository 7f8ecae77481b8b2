"""Skew-split scans and the identity graph against brute-force versions built in Python."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import pandas as pd
import pytest

from loanfeed.operators import monitoring, movements, quality
from tests.builders import frame


def _movements(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        loan = 1 if rnd.random() < 0.4 else rnd.randint(2, 8)  # loan 1 is the hot one
        nature = rnd.choice(["C", "A", " c", "a ", None, "X"])
        amount = None if rnd.random() < 0.05 else D(rnd.randint(-500, 50000)) / 100
        rows.append(dict(movement_id=i * 3 + rnd.randint(0, 2), loan_id=loan, op_date=dt.date(2026, 6, 1),
                         nature=nature, amount=amount, recorded_at=dt.datetime(2026, 6, 1, 8)))
    return rows


def _running_brute(rows):
    out = {}
    for loan in {r["loan_id"] for r in rows}:
        total = D(0)
        seq = 0
        for r in sorted((r for r in rows if r["loan_id"] == loan), key=lambda r: r["movement_id"]):
            n = (r["nature"] or "").strip().upper()
            sign = 1 if n == "C" else -1 if n == "A" else 0
            total += sign * (r["amount"] or D(0))
            seq += 1
            out[r["movement_id"]] = (seq, total)
    return out


def test_running_balance_split_matches_plain_scan(spark):
    rows = _movements(spark)
    expected = _running_brute(rows)
    df = frame(spark, "movements", rows)
    for split_rows in (1_000_000, 7, 1):
        got = {r["movement_id"]: (r["movement_seq"], r["running_balance"])
               for r in movements.loan_running_balance(df, split_rows=split_rows).collect()}
        assert got == expected, split_rows


def test_running_balance_with_bunched_and_far_apart_ids(spark):
    # Most ids of the loan lie in one short stretch, a few are over ten trillion away.
    ids = [*range(1, 4001), *(20_000_000_000_000 + i for i in range(40))]
    rows = [dict(movement_id=i, loan_id=1, op_date=dt.date(2026, 6, 1), nature="C", amount=D(1)) for i in ids]
    df = frame(spark, "movements", rows)
    starts = movements.range_starts(df, 400).first()["_starts"]
    cuts = [0, *starts, ids[-1] + 1]
    sizes = [sum(lo <= i < hi for i in ids) for lo, hi in zip(cuts, cuts[1:])]
    assert len(sizes) > 5 and max(sizes) < 1000
    got = movements.loan_running_balance(df, split_rows=400).orderBy("movement_id").collect()
    assert [(r["movement_seq"], r["running_balance"]) for r in got] == [(n, D(n)) for n in range(1, len(ids) + 1)]


def _streaks_brute(rows):
    out = {}
    for service in {r[1] for r in rows}:
        count, start = 0, None
        for run_id, _, ts, outcome in sorted((r for r in rows if r[1] == service), key=lambda r: (r[2], r[0])):
            if outcome == "failure":
                count += 1
                start = ts if count == 1 else start
            elif outcome == "success":
                count, start = 0, None
            out[run_id] = (count, start if count > 0 else None)
    return out


def _ticks(seed=5, n=600):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        outcome = rnd.choices(["success", "failure", "exception", "Failure"], [3, 5, 1, 1])[0]
        rows.append((i, rnd.randint(1, 3), ts, outcome))
    rows.append((n, 1, rows[0][2], "failure"))  # a tie on ts, ordered by run_id
    return rows


def test_failure_streaks_chunked_matches_sequential(spark):
    rows = _ticks()
    runs = spark.createDataFrame(rows, "run_id long, service_id long, ts timestamp_ntz, outcome string")
    expected = _streaks_brute(rows)
    for chunk in (86_400, 3_600, 60):
        got = {r["run_id"]: (r["failure_count"], r["streak_started_at"])
               for r in monitoring.failure_streaks(runs, chunk_seconds=chunk).collect()}
        assert got == expected, chunk


def test_quiet_period_starts_chunked_matches_sequential(spark):
    rows = _ticks(seed=9)
    runs = spark.createDataFrame(rows, "run_id long, service_id long, ts timestamp_ntz, outcome string")
    pdf = pd.DataFrame(rows, columns=["run_id", "service_id", "ts", "outcome"]).sort_values(["service_id", "ts", "run_id"])
    minute = pdf["ts"].dt.hour * 60 + pdf["ts"].dt.minute
    pdf["active"] = (minute >= 360) & (minute < 1381)
    pdf["prev"] = pdf.groupby("service_id")["active"].shift(1).astype("object")
    first = pdf["prev"].isna()
    prev_active = pdf["prev"].eq(True)
    expected = set(pdf[(~pdf["active"]) & (first | prev_active)]["run_id"])
    for chunk in (86_400, 600):
        got = {r["run_id"] for r in monitoring.quiet_period_starts(runs, chunk_seconds=chunk).collect()}
        assert got == expected


def _clusters_brute(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(v):
        v = (v or "").strip().upper()
        return v or None

    for r in rows:
        find(("c", r["customer_id"]))
        for kind in ("tax_id", "national_id"):
            v = norm(r.get(kind))
            if v is not None:
                a, b = find(("c", r["customer_id"])), find((kind, v))
                parent[a] = b
    groups = {}
    for r in rows:
        groups.setdefault(find(("c", r["customer_id"])), set()).add(r["customer_id"])
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_identity_clusters_match_union_find(spark):
    # Made-up identities: a chain linked alternately by tax id and national id, case and blank variants,
    # empty and null values that must link nothing, and one tax id shared by many records.
    rows = [
        dict(customer_id=1, tax_id="aaa", national_id="n1"),
        dict(customer_id=2, tax_id=" AAA ", national_id="n2"),
        dict(customer_id=3, tax_id="bbb", national_id="N2"),
        dict(customer_id=4, tax_id="bbb ", national_id=None),
        dict(customer_id=5, tax_id="", national_id=""),
        dict(customer_id=6, tax_id=None, national_id="   "),
        dict(customer_id=7, tax_id="ccc", national_id="n7"),
    ] + [dict(customer_id=100 + i, tax_id="HOT", national_id=f"h{i}") for i in range(30)] + [
        dict(customer_id=200, tax_id="zzz", national_id="h29"),
    ]
    df = frame(spark, "customers", rows)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in quality.customer_identity_clusters(df).collect()}
    assert got == _clusters_brute(rows)


@pytest.mark.parametrize("n", [1_000, 10_000])
def test_identity_clusters_of_a_long_chain_with_shuffled_ids(spark, n):
    # Made-up identities: one chain of records, linked alternately by tax id and national id.
    ids = list(range(n))
    random.Random(n).shuffle(ids)
    rows = [dict(customer_id=ids[i], tax_id=f"t{i // 2}", national_id=f"n{(i + 1) // 2}") for i in range(n)]
    df = frame(spark, "customers", rows)
    clusters = quality.customer_identity_clusters(df, max_rounds=round(1.5 * math.log2(n)))
    assert {(r["cluster_id"], r["cluster_size"]) for r in clusters.collect()} == {(0, n)}


def test_white_space_around_identities_does_not_matter(spark):
    # Made-up identities with a tab, a no-break space and line ends around them.
    rows = [dict(customer_id=1, tax_id="\tabc"), dict(customer_id=2, tax_id="ABC\r\n"), dict(customer_id=3, tax_id="\u00a0abc "),
            dict(customer_id=4, tax_id="a bc")]
    df = frame(spark, "customers", rows)
    conflicts = quality.customer_identity_conflicts(df).collect()
    assert [(r["tax_id"], r["customers"], r["customer_ids"]) for r in conflicts] == [("ABC", 3, [1, 2, 3])]
    assert {r["customer_id"]: r["cluster_id"] for r in quality.customer_identity_clusters(df).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_identity_clusters_on_the_customer_tables(spark):
    from loanfeed import jobs
    from tests.conftest import data_dir

    for dataset in ("sf0.01", "odd"):
        root = data_dir(dataset)
        rows = [r.asDict() for r in jobs.Ledger(spark, root).customers.collect()]
        rows = [r for r in rows if r["customer_id"] is not None]
        got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
               for r in jobs.customer_identity_clusters(spark, root).collect()}
        assert got == _clusters_brute(rows), dataset
