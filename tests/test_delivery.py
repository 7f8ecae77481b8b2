"""Delivery with an in-process fake endpoint: classification, audit, cursor, state upsert."""

import datetime as dt
import json
import os
import sys
from decimal import Decimal as D

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from loanfeed.operators.delivery import FEED_ENDPOINT, accepted_state, delivered_documents, merge_accepted
from loanfeed.plans.delivery import Outcome, deliver, to_payloads
from loanfeed.plans.feed import run_feed
from loanfeed.plans.incremental import CursorStore
from loanfeed.plans.report import RECORD_COLUMNS, portfolio_balance_report
from loanfeed.sources.ledger import Ledger
from tests.builders import frame, tables
from tests.conftest import data_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


NOON = dt.datetime(2026, 6, 30, 12)


class FakeEndpoint:
    """Answers by key: 0 -> timeout, 1 -> error, 2 -> HTTP 400, else 200. Made up for the test."""

    def __call__(self, endpoint, key, payload, timeout, idempotency_key):
        tail = int(key) % 10
        if tail == 0:
            return Outcome(error_kind="timeout", error_text="timed out")
        if tail == 1:
            return Outcome(error_kind="exception", error_text="boom")
        if tail == 2:
            return Outcome(400, "Bad Request", "no", 5)
        return Outcome(200, "OK", "yes", 3)


def test_four_outcomes_are_classified_and_audited(spark, scratch):
    payloads = spark.createDataFrame([(str(k), json.dumps({"k": k})) for k in (10, 11, 12, 13)], "key string, payload string")
    result = deliver(spark, payloads, 7, scratch, FakeEndpoint(), concurrency=2, now=dt.datetime(2026, 6, 30, 9))
    got = {r["object_key"]: (r["status_code"], r["reason"], r["ok"], r["elapsed_ms"]) for r in result.responses.collect()}
    assert got == {
        10: (504, "Timeout Error", False, None),
        11: (500, "Task Exception", False, None),
        12: (400, "Bad Request", False, 5),
        13: (200, "OK", True, 3),
    }
    audit = result.audit_responses.collect()
    assert len(audit) == 4
    sent = json.loads(audit[0]["original_request"])
    assert sent["accepted_at"].startswith("2026-06-30T09:00:00") and sent["object_type"] == 1


def test_payload_round_trip_keeps_nulls_and_order(spark):
    loan = dict(loan_id=5, customer_id=7, product_id=1001, branch_id=1, frequency_id="M", status="V",
                start_date=dt.date(2024, 1, 1), maturity_date=dt.date(2025, 1, 1), amount=D("10.00"),
                fixed_rate=D("1.00"), cap_current=D("1.00"), cap_late=None, cap_overdue=D("0.00"),
                cap_not_payable=D("0.00"), int_accrued=D("0.00"), int_late=D("0.00"), int_overdue=D("0.00"),
                int_off_book=D("0.00"), pen_current=D("0.00"), pen_overdue=D("0.00"), pen_nonperforming=D("0.00"))
    t = tables(spark, loans=[loan], products=[dict(product_id=1001, description="x")],
               frequencies=[dict(frequency_id="M", description="m")],
               customers=[dict(customer_id=7, tax_id=None, national_id="N", external_person_id="E", account_no=1)])
    recs = portfolio_balance_report(t, dt.date(2024, 6, 1), dt.datetime(2024, 6, 1, 8))
    row = to_payloads(recs).first()
    doc = json.loads(row["payload"])
    assert row["key"] == "5" and list(doc) == RECORD_COLUMNS
    assert doc["SaldoCuenta"] is None and doc["Rfc"] is None and doc["VencidoCapital"] == 0
    assert doc["FechaUltimoPagoCapital"] == "2024-01-01" and doc["Negocio"] == 0 and doc["IdProducto"] == "1001"


def test_feed_run_moves_cursor_once_and_second_poll_is_empty(spark, scratch):
    led = Ledger(spark, data_dir("sf0.001"))
    first = run_feed(spark, led, scratch, 1, FakeEndpoint(), concurrency=2, now=NOON)
    sent = first.responses.count()
    assert sent > 0 and first.audit_responses.count() == sent
    keys = [r["object_key"] for r in first.responses.collect()]
    assert len(keys) == len(set(keys))
    cursor = CursorStore(spark, os.path.join(scratch, "cursor")).read()
    assert cursor > 0
    second = run_feed(spark, led, scratch, 2, FakeEndpoint(), concurrency=2, now=NOON)
    assert second.responses.count() == 0
    assert CursorStore(spark, os.path.join(scratch, "cursor")).read() == cursor


def test_cursor_keys_move_forward_independently(spark, scratch):
    from loanfeed.plans.incremental import COMMIT_SCHEMA

    path = os.path.join(scratch, "cursor")
    store = CursorStore(spark, path)
    assert store.read() == 0
    assert store.advance(10) == 10
    assert store.advance(5) == 10 and store.advance(None) == 10
    assert store.advance(7, key_id=2) == 7
    assert store.read() == 10 and store.read(key_id=2) == 7
    key_folder = os.path.join(path, "service_id=1", "key_id=1")
    # A write that failed after making its day folder leaves no rows; it is skipped.
    os.makedirs(os.path.join(key_folder, "day=2999-01-01", "_temporary"))
    assert store.read() == 10
    # A commit filed under a later day (a clock set back since) stays the newest.
    spark.createDataFrame([(20, dt.datetime(2999, 1, 2))], COMMIT_SCHEMA).write.parquet(
        os.path.join(key_folder, "day=2999-01-02")
    )
    assert store.read() == 20
    assert store.advance(25) == 25 and store.read() == 25
    assert sorted(os.listdir(key_folder))[-1] == "day=2999-01-02"
    assert store.read(key_id=2) == 7


def test_cursor_window_selects_loans_and_high_water(spark):
    from loanfeed.operators.movements import changed_loans, movement_high_water

    day = dt.date(2024, 3, 15)
    rows = [dict(movement_id=i, loan_id=l, op_date=day, recorded_at=dt.datetime(2024, 3, 15, 9)) for i, l in
            [(10, 1), (11, 2), (12, 2), (13, 3)]] + [dict(movement_id=14, loan_id=9, op_date=dt.date(2024, 3, 14),
                                                        recorded_at=dt.datetime(2024, 3, 15, 9))]
    t = tables(spark, movements=rows)
    got = {r["loan_id"]: r["movements"] for r in changed_loans(t.movements, day, cursor=10, high_water=13).collect()}
    assert got == {2: 2, 3: 1}
    assert movement_high_water(t.movements, day).first()["high_water"] == 13
    assert movement_high_water(t.movements, dt.date(2024, 3, 16)).first()["high_water"] is None


def _merged(spark, parts, path):
    """Merges the parts one after the other, each into a folder of its own, and returns the documents of the last state."""
    last = None
    for step, part in enumerate(parts):
        merge_accepted(part, last).write.parquet(os.path.join(path, str(step)))
        last = spark.read.parquet(os.path.join(path, str(step)))
    return sorted(map(tuple, delivered_documents(last).collect()), key=str)


def _folded(responses):
    return sorted(map(tuple, accepted_state(responses, FEED_ENDPOINT).collect()), key=str)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_delivered_state_merged_in_steps_matches_one_fold(spark, scratch, dataset):
    responses = Ledger(spark, data_dir(dataset)).delivery_responses
    low, cut, high = responses.approxQuantile("run_id", [0.0, 0.5, 1.0], 0.0)
    first, second = responses.filter(F.col("run_id") <= cut), responses.filter(F.col("run_id") > cut)
    # The later half comes first, and everything is replayed in the end.
    assert _merged(spark, [second, first, responses, responses], scratch) == _folded(responses)


def test_failed_keys_are_sent_again_in_the_next_run(spark, scratch):
    from loanfeed.operators.delivery import failed_delivery_resend

    led = Ledger(spark, data_dir("sf0.001"))
    first = run_feed(spark, led, scratch, 1, FakeEndpoint(), concurrency=2, now=NOON)
    failed = failed_delivery_resend(first.responses)
    failed_keys = {r["object_key"] for r in failed.collect()}
    assert failed_keys and all(k % 10 in (0, 1, 2) for k in failed_keys)
    second = run_feed(spark, led, scratch, 2, FakeEndpoint(), concurrency=2, now=NOON, resend=failed)
    assert {r["object_key"] for r in second.responses.collect()} == failed_keys


def test_snapshot_load_stops_before_writing_when_a_source_is_missing(spark, scratch):
    import pytest

    from loanfeed.sources.snapshot import SourceUnreachable, load_snapshot

    target = os.path.join(scratch, "snapshot")
    with pytest.raises(SourceUnreachable):
        load_snapshot(spark, os.path.join(scratch, "no-such-ledger"), target)
    assert not os.path.exists(target)


def test_delivered_state_keeps_one_row_for_a_missing_key(spark, scratch):
    responses = Ledger(spark, data_dir("sf0.001")).delivery_responses
    feed = responses.filter(F.col("end_point") == FEED_ENDPOINT).filter(F.col("ok"))
    # Replies without a key, made up for the test: one in an early run, one in a later one.
    one = feed.orderBy("run_id", "object_key").limit(1).withColumn("object_key", F.lit(None).cast("bigint"))
    everything = feed.unionByName(one).unionByName(one.withColumn("run_id", F.col("run_id") + 10_000))
    got = _merged(spark, [one, everything], scratch)
    assert got == _folded(everything) and [r[4] for r in got if r[0] is None] == [2]


def test_a_run_merged_in_two_parts_keeps_all_its_loans(spark, scratch):
    # Made-up replies of one run; the second merge repeats the first reply and adds another loan's.
    rows = [dict(run_id=1, finished_at=dt.datetime(2026, 6, 1, 8, k), object_key=k, original_request=f"doc {k}", end_point=FEED_ENDPOINT,
                 status_code=200, reason="OK", text="", message="", ok=True, elapsed_ms=1) for k in (1, 2)]
    got = _merged(spark, [frame(spark, "delivery_responses", part) for part in (rows[:1], rows, rows)], scratch)
    assert [(r[0], r[3], r[4]) for r in got] == [(1, "doc 1", 1), (2, "doc 2", 1)]


def test_feed_run_outside_active_hours_sends_nothing_and_keeps_the_cursor(spark, scratch):
    led = Ledger(spark, data_dir("sf0.001"))
    asleep = run_feed(spark, led, scratch, 1, FakeEndpoint(), concurrency=2, now=dt.datetime(2026, 6, 30, 23, 1))
    assert asleep.responses.count() == 0 and CursorStore(spark, os.path.join(scratch, "cursor")).read() == 0
    assert run_feed(spark, led, scratch, 2, FakeEndpoint(), concurrency=2, now=dt.datetime(2026, 6, 30, 23, 0)).responses.count() > 0
