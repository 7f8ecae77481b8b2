"""Jobs over whole ledgers: the feed's gate, stored audit entries and exported documents."""

import datetime as dt
import json

import pytest

from loanfeed import jobs
from loanfeed.operators.delivery import FEED_ENDPOINT
from loanfeed.plans.report import RECORD_COLUMNS
from loanfeed.sources.ledger import Ledger, business_context
from tests.builders import frame
from tests.conftest import data_dir


@pytest.mark.parametrize("params, expected", [
    ({"business_date": "2026-06-30", "day_close_running": " n "}, (dt.date(2026, 6, 30), " n ", True)),
    ({"business_date": "2026-02-30", "day_close_running": "S"}, (None, "S", False)),
    ({"business_date": "2026-06-30"}, (dt.date(2026, 6, 30), None, False)),
    ({"day_close_running": None}, (None, None, False)),
    ({}, (None, None, False)),
])
def test_feed_opens_only_when_no_day_close_runs(spark, params, expected):
    rows = [dict(key=k, value=v) for k, v in params.items()]
    assert [tuple(r) for r in business_context(frame(spark, "ledger_params", rows)).collect()] == [expected]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_reply_of_the_feed_has_an_audit_entry(spark, folder):
    now = dt.datetime(2026, 7, 1, 9, 30)
    copied = ["run_id", "object_key", "original_request", "end_point", "status_code", "reason", "text", "message", "ok", "elapsed_ms"]
    replies = Ledger(spark, data_dir(folder)).delivery_responses.filter(f"end_point = '{FEED_ENDPOINT}'").select(copied)
    entries = jobs.audit_records(spark, data_dir(folder), now)
    assert entries.columns == [*copied, "accepted_at", "date", "object_type", "service_id", "attempts"]
    assert sorted(map(repr, entries.select(copied).collect())) == sorted(map(repr, replies.collect()))
    stamps = entries.select("accepted_at", "date", "object_type", "service_id", "attempts").distinct().collect()
    assert [tuple(r) for r in stamps] == [(now, now.date(), 1, 1, 1)]


def test_exported_documents_hold_the_records(spark):
    records = {r["PrestamoId"]: r.asDict() for r in jobs.portfolio_balance_report(spark, data_dir("sf0.001")).collect()}
    exported = {r["key"]: json.loads(r["payload"]) for r in jobs.balance_payload_export(spark, data_dir("sf0.001")).collect()}
    assert exported.keys() == records.keys() and exported
    for key, document in exported.items():
        assert list(document) == RECORD_COLUMNS
        for name, value in records[key].items():
            if name == "FechaHoraCreaRegistro" or name == "FechaHoraDatos":
                continue  # the time of the run
            if isinstance(value, dt.date):
                value = value.isoformat()
            elif value is not None and not isinstance(value, (str, int)):
                value = float(value)
            assert document[name] == value, name
