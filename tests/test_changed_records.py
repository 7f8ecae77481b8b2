"""The records one feed poll delivers, checked against a selection made with pandas."""

import datetime as dt

import pandas as pd
import pytest

from loanfeed import jobs
from loanfeed.plans import report as report_plan
from loanfeed.sources.ledger import business_context
from tests.compare import diff_frames
from tests.conftest import data_dir

WHEN = dt.datetime(2026, 7, 1, 8, 30, 0)


def _polled_loans(root: str, as_of: dt.date) -> list[int]:
    mv = pd.read_parquet(f"{root}/movements.parquet", columns=["movement_id", "loan_id", "op_date"])
    on_date = mv[pd.to_datetime(mv["op_date"]).dt.date == as_of]
    # Cursor 0 and the date's own high-water mark: every positive id of the date.
    return sorted({int(x) for x in on_date.loc[on_date["movement_id"] > 0, "loan_id"].dropna()})


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_changed_records_report_exactly_the_polled_loans(spark, dataset):
    root = data_dir(dataset)
    ctx = jobs.Context(spark, root)
    got = jobs.changed_balance_records(spark, root, WHEN)
    feed_open = business_context(ctx.ledger.ledger_params).first()["feed_open"]
    if not feed_open:
        assert got.count() == 0
        return
    ids = _polled_loans(root, ctx.as_of)
    assert ids, "the business date has movements"
    scope = spark.createDataFrame([(i,) for i in ids], "loan_id BIGINT")
    want = report_plan.portfolio_balance_report(ctx.ledger, ctx.as_of, WHEN, scope=scope, options=ctx.options)
    problem = diff_frames(got, want)
    assert problem is None, problem
    reported = {int(r[0]) for r in got.select("PrestamoId").collect()}
    assert reported <= set(ids)


def test_open_changed_loans_match_the_portfolio_records(spark):
    root = data_dir("sf0.01")
    changed = jobs.changed_balance_records(spark, root, WHEN)
    portfolio = jobs.portfolio_balance_report(spark, root, WHEN)
    open_changed = changed.join(portfolio.select("PrestamoId"), "PrestamoId", "left_semi")
    assert open_changed.count() > 0
    problem = diff_frames(open_changed, portfolio.join(changed.select("PrestamoId"), "PrestamoId", "left_semi"))
    assert problem is None, problem
