"""Plan checks: work stays on the JVM, filters and column lists reach the scan, no single-task windows."""

import datetime as dt

from loanfeed import jobs
from loanfeed.operators import monitoring, movements
from loanfeed.sources.ledger import Ledger
from tests.conftest import data_dir


def _physical(df) -> str:
    spark = df.sparkSession
    wide = {"spark.sql.debug.maxToStringFields": "1000", "spark.sql.maxMetadataStringLength": "10000"}
    before = {k: spark.conf.get(k, None) for k in wide}
    for k, v in wide.items():
        spark.conf.set(k, v)
    try:
        return df._jdf.queryExecution().sparkPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_report_runs_without_python(spark):
    plan = _physical(jobs.portfolio_balance_report(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_installments_are_aggregated_once_in_the_report(spark):
    plan = _physical(jobs.portfolio_balance_report(spark, data_dir("sf0.001")))
    installment_scans = [line for line in plan.splitlines() if "FileScan" in line and "installments" in line]
    assert len(installment_scans) == 1


def test_date_filters_reach_the_scan(spark):
    aged = _physical(jobs.installment_aging(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(payable_date), LessThan(payable_date," in aged
    changed = _physical(jobs.changed_loans(spark, data_dir("sf0.001")))
    assert "EqualTo(op_date," in changed and "GreaterThan(movement_id,0)" in changed


def test_scans_read_only_needed_columns(spark):
    plan = _physical(jobs.movement_activity_daily(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "description" not in scan and "reference" not in scan


def test_ordered_scans_are_partitioned(spark):
    led = Ledger(spark, data_dir("sf0.001"))
    for df in (movements.loan_running_balance(led.movements), monitoring.failure_streaks(led.service_runs)):
        df.write.format("noop").mode("overwrite").save()
        executed = df._jdf.queryExecution().executedPlan().toString()
        # A window without a partition key would need every row in one partition.
        assert "SinglePartition" not in _physical(df) and "SinglePartition" not in executed


def test_portfolio_figures_take_the_business_date_from_the_ledger(spark):
    ctx = jobs.Context(spark, data_dir("sf0.001"))
    assert ctx.as_of == dt.date(2026, 6, 30)


def test_poll_scope_filters_installments_before_the_shuffle(spark):
    df = jobs.changed_balance_records(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "installments" in line)
    # Walking up from the installment scan, the broadcast semi join comes before any exchange.
    above = [line for line in reversed(lines[:scan]) if "Exchange" in line or "LeftSemi" in line]
    nearest = next(line for line in above if "BroadcastHashJoin" in line or "Exchange hashpartitioning" in line)
    assert "LeftSemi" in nearest and "BroadcastHashJoin" in nearest


def _shuffled_columns(df) -> list[str]:
    """What each exchange of the initial plan moves."""
    found, todo = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            found.append(node.output().toString())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


def test_reply_texts_are_not_shuffled_to_count_replies(spark):
    for job in (jobs.delivery_summary, jobs.audit_summary, jobs.delivery_status_breakdown):
        moved = _shuffled_columns(job(spark, data_dir("sf0.001")))
        assert moved and not any("original_request" in columns for columns in moved), job.__name__


def test_credit_lines_are_read_only_where_a_limit_is_used(spark):
    for job, used in ((jobs.customer_profile, False), (jobs.branch_aging_summary, False), (jobs.product_portfolio_summary, False), (jobs.credit_limits, True)):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert ("authorized" in plan) == used, job.__name__
