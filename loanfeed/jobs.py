"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads ``<root>/<table>.parquet``, fixes the business date and the
report labels once from ``ledger_params``, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfeed.operators import risk
from loanfeed.operators import (aging, delinquency, delivery, dues, exposure, history, lifetime, month_close, monitoring, movements, payments,
                                pickup, portfolio, profile, quality, waterfall)
from loanfeed.plans import report as report_plan
from loanfeed.plans import delivery as delivery_plan
from loanfeed.plans.incremental import incremental_report, select_loans
from loanfeed.session import checkpoint_root, scratch_path
from loanfeed.sources.ledger import Ledger, business_context as _business_context
from loanfeed.sources.schemas import SCHEMAS
from loanfeed.sources.snapshot import load_snapshot
from loanfeed.streaming import activity as stream_activity
from loanfeed.streaming import alerts as stream_alerts
from loanfeed.streaming.sink import file_stream


class Context:
    """The ledger of one run with its business date and report options.

    The few parameters needed are read in one small query on the driver
    (at most four rows of the parameter table).
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None):
        self.spark = spark
        self.ledger = Ledger(spark, root)
        params = self.ledger.ledger_params
        wanted = ["business_date", "system_label", "origin_label", "tax_factor"]
        values = {
            r["key"]: r["value"]
            for r in params.filter(params["key"].isin(wanted)).select("key", "value").collect()
        }
        if as_of is None:
            try:
                as_of = dt.date.fromisoformat((values.get("business_date") or "").strip())
            except ValueError as exc:
                raise ValueError("ledger_params has no valid business_date") from exc
        self.as_of = as_of
        defaults = report_plan.ReportOptions()
        self.options = report_plan.ReportOptions(
            system_label=values.get("system_label", defaults.system_label),
            origin_label=values.get("origin_label", defaults.origin_label),
            tax_factor=Decimal(values["tax_factor"]) if values.get("tax_factor") else defaults.tax_factor,
        )


def _ctx(spark: SparkSession, root: str) -> Context:
    return Context(spark, root)


# --- context and code tables -------------------------------------------------


def business_context(spark: SparkSession, root: str) -> DataFrame:
    return _business_context(Ledger(spark, root).ledger_params)


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return dues.month_spine(spark, c.as_of, c.options.months)


# --- aging -------------------------------------------------------------------


def installment_aging(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return aging.installment_aging(c.ledger.installments, c.as_of)


def aging_by_band(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return aging.aging_by_band(aging.installment_aging(c.ledger.installments, c.as_of))


def aging_pivot(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return aging.aging_pivot(aging.installment_aging(c.ledger.installments, c.as_of))


def aging_pivot_cents(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return aging.aging_pivot_cents(aging.installment_aging(c.ledger.installments, c.as_of))


# --- dues --------------------------------------------------------------------


def installment_dues(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return dues.installment_dues(c.ledger.installments, c.as_of)


def dues_by_month(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    d = dues.installment_dues(c.ledger.installments, c.as_of)
    return dues.dues_by_month(d, c.as_of, c.options.tax_factor)


def dues_pivot(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    d = dues.installment_dues(c.ledger.installments, c.as_of)
    return dues.dues_pivot(d, c.as_of, c.options.tax_factor)


# --- delinquency -------------------------------------------------------------


def installment_counters(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return delinquency.installment_counters(c.ledger.installments, c.as_of)


def oldest_arrears(spark: SparkSession, root: str) -> DataFrame:
    return delinquency.oldest_arrears(Ledger(spark, root).installments)


def delinquency_status(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return delinquency.delinquency_status(c.ledger.loans, c.ledger.installments, c.as_of)


# --- payments ----------------------------------------------------------------


def last_payment_dates(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return payments.last_payment_dates(led.loans, led.payments)


def last_payment_dates_independent(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return payments.last_payment_dates(led.loans, led.payments, independent_dates=True)


def interest_only_payment_loans(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return payments.interest_only_payment_loans(led.loans, led.payments)


def duplicate_payment_lines(spark: SparkSession, root: str) -> DataFrame:
    return payments.duplicate_payment_lines(Ledger(spark, root).payments)


def payment_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_activity_daily(Ledger(spark, root).payments)


# --- profiles ----------------------------------------------------------------


def loan_profile(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return profile.loan_profile(led.loans, led.credit_lines, led.products, led.frequencies)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    prof = profile.loan_profile(led.loans, led.credit_lines, led.products, led.frequencies)
    return profile.customer_profile(led.customers, prof)


def credit_limits(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return profile.credit_limits(led.loans, led.credit_lines)


def legacy_id_match(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return profile.legacy_id_match(led.loans, led.loan_xref)


# --- the balance report -------------------------------------------------------


def portfolio_balance_report(spark: SparkSession, root: str, generated_at: dt.datetime | None = None) -> DataFrame:
    c = _ctx(spark, root)
    when = generated_at or dt.datetime.now()
    return report_plan.portfolio_balance_report(c.ledger, c.as_of, when, options=c.options)


def changed_balance_records(spark: SparkSession, root: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Balance records of the loans one feed poll from an empty cursor delivers.

    The scope is every loan with a movement on the business date up to the
    high-water mark; scoped loans are reported whatever their status. With the
    day-close gate closed the poll selects nothing.
    """
    c = _ctx(spark, root)
    when = generated_at or dt.datetime.now()
    return incremental_report(c.ledger, 0, when, c.options, as_of=c.as_of).records


def _records(spark: SparkSession, root: str) -> tuple[Context, DataFrame]:
    c = _ctx(spark, root)
    recs = report_plan.portfolio_balance_report(c.ledger, c.as_of, dt.datetime.now(), options=c.options)
    return c, recs


def branch_aging_summary(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.branch_aging_summary(_records(spark, root)[1])


def product_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.product_portfolio_summary(_records(spark, root)[1])


def cash_flow_projection(spark: SparkSession, root: str) -> DataFrame:
    c, recs = _records(spark, root)
    return portfolio.cash_flow_projection(recs, spark, c.as_of)


def arrears_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.arrears_top_customers(_records(spark, root)[1])


def days_past_due_distribution(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.days_past_due_distribution(_records(spark, root)[1])


def approx_days_past_due_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.approx_days_past_due_quantiles(_records(spark, root)[1])


def credit_line_utilization(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return portfolio.credit_line_utilization(led.loans, led.credit_lines)


def first_default_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.first_default_cohorts(Ledger(spark, root).loans)


def installment_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.installment_status_mix(Ledger(spark, root).installments)


def payment_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Which payment line pays how much of which installment, oldest debt first."""
    checkpoint_root(spark)
    led = Ledger(spark, root)
    return waterfall.payment_waterfall(led.payments, led.installments)


def loan_effective_rates(spark: SparkSession, root: str) -> DataFrame:
    """The yearly rate that each borrower really pays."""
    led = Ledger(spark, root)
    return lifetime.loan_effective_rates(led.loans, led.installments)


def first_default_survival(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of each product's loans still free of default at each age."""
    c = Context(spark, root, as_of)
    return lifetime.first_default_survival(c.ledger.loans, c.as_of)


# --- data quality -------------------------------------------------------------


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(Ledger(spark, root))


def customer_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_identity_conflicts(Ledger(spark, root).customers)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_identity_clusters(Ledger(spark, root).customers)


def identity_typo_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose identifiers differ by a single typing error."""
    return quality.identity_typo_pairs(Ledger(spark, root).customers)


def report_exclusions(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return quality.report_exclusions(led.loans, led.products, led.frequencies, led.customers)


def overdue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return quality.overdue_reconciliation(c.ledger.loans, c.ledger.installments, c.as_of)


# --- movements -----------------------------------------------------------------


def late_posted_movements(spark: SparkSession, root: str) -> DataFrame:
    return movements.late_posted_movements(Ledger(spark, root).movements)


def movement_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return movements.movement_activity_daily(Ledger(spark, root).movements)


def approx_changed_loans_per_day(spark: SparkSession, root: str) -> DataFrame:
    return movements.approx_changed_loans_per_day(Ledger(spark, root).movements)


def changed_loans(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return movements.changed_loans(c.ledger.movements, c.as_of)


def movement_high_water(spark: SparkSession, root: str) -> DataFrame:
    c = _ctx(spark, root)
    return movements.movement_high_water(c.ledger.movements, c.as_of)


def loan_activity_top(spark: SparkSession, root: str) -> DataFrame:
    return movements.loan_activity_top(Ledger(spark, root).movements)


def loan_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return movements.loan_running_balance(Ledger(spark, root).movements)


def movement_pickup(spark: SparkSession, root: str, service_id: int = 1) -> DataFrame:
    """Which poll of a service picked up each movement, and how long the movement waited."""
    led = Ledger(spark, root)
    return pickup.movement_pickup(led.movements, led.service_runs, service_id)


def balance_history(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """What each loan owed at the end of any past day, as periods of one balance."""
    c = Context(spark, root, as_of)
    return movements.balance_history(c.ledger.loans, c.ledger.movements, c.as_of)


# --- run log -------------------------------------------------------------------


def active_hour_ticks(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.active_hour_ticks(Ledger(spark, root).service_runs)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.failure_streaks(Ledger(spark, root).service_runs)


def failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.failure_alerts(monitoring.failure_streaks(Ledger(spark, root).service_runs))


def quiet_period_starts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.quiet_period_starts(Ledger(spark, root).service_runs)


def run_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.run_outcome_daily(Ledger(spark, root).service_runs)


# --- delivery log ----------------------------------------------------------------


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    return delivery.rejected_requests(Ledger(spark, root).delivery_responses)


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return delivery.delivery_summary(led.delivery_responses, led.service_runs)


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return delivery.audit_summary(Ledger(spark, root).delivery_responses)


def audit_records(spark: SparkSession, root: str, now: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Builds an audit entry per feed reply and appends them to the audit table in ``target``, a new one unless given; returns the table."""
    responses = delivery.at_endpoint(Ledger(spark, root).delivery_responses, delivery.FEED_ENDPOINT)
    entries = delivery.audit_records(responses, now or dt.datetime.now())
    return delivery.append_audit(entries, target or scratch_path(spark, "audit"))


def delivery_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_status_breakdown(Ledger(spark, root).delivery_responses)


def failed_delivery_resend(spark: SparkSession, root: str) -> DataFrame:
    return delivery.failed_delivery_resend(Ledger(spark, root).delivery_responses)


def approx_delivery_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery.approx_delivery_latency_percentiles(Ledger(spark, root).delivery_responses)


# --- written outputs: snapshot, payload export, delivered state ------------------


def ledger_snapshot_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads the ledger into ``target``, a fresh folder under the shared checkpoint root unless given; returns counts."""
    return load_snapshot(spark, root, target or scratch_path(spark, "snapshot"))


def balance_payload_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the portfolio's keyed JSON documents and returns them as read back."""
    c, recs = _records(spark, root)
    path = delivery_plan.write_payloads(delivery_plan.to_payloads(recs), scratch_path(spark, "payloads"))
    return spark.read.schema("key STRING, payload STRING").json(path)


def delivered_state_upsert(spark: SparkSession, root: str, last: str | None = None, target: str | None = None) -> DataFrame:
    """Merges the feed's accepted replies into the state stored in ``last``, if any, and returns the newest document of each loan.

    The merged state is written to ``target``, a new folder under the shared checkpoint root unless given; pass it as ``last`` next time.
    """
    path = target or scratch_path(spark, "delivered_state")
    delivery.merge_accepted(Ledger(spark, root).delivery_responses, spark.read.parquet(last) if last else None).write.parquet(path)
    return delivery.delivered_documents(spark.read.parquet(path))


# --- streams (run to the end of the available input) ------------------------------


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    # A one-character class makes the name a glob, so the single file is a stream source.
    return file_stream(spark, root, f"{table}[.]parquet", SCHEMAS[table])


def streaming_movement_activity(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streams/movement_activity")
    run = stream_activity.start_movement_activity(_stream(spark, root, "movements"), f"{base}/out", f"{base}/checkpoint")
    run.await_all()
    return stream_activity.movement_activity_table(spark, f"{base}/out")


def streaming_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streams/delivery_summary")
    run = stream_activity.start_delivery_summary(
        _stream(spark, root, "delivery_responses"), f"{base}/out", f"{base}/checkpoint"
    )
    run.await_all()
    return stream_activity.delivery_summary_table(spark, f"{base}/out")


def streaming_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streams/failure_alerts")
    run = stream_alerts.start_failure_alerts(_stream(spark, root, "service_runs"), f"{base}/out", f"{base}/checkpoint")
    run.await_all()
    return stream_alerts.alerts_table(spark, f"{base}/out")


# --- arrears risk -----------------------------------------------------------------


def arrears_risk_model(spark: SparkSession, root: str, horizon_days: int = 90) -> DataFrame:
    """Scores every open current loan by its risk of arrears within `horizon_days`; prints the held-out area under the ROC curve."""
    c = _ctx(spark, root)
    checkpoint_root(spark)
    tables = (c.ledger.loans, c.ledger.installments, c.ledger.payments)
    cutoff = c.as_of - dt.timedelta(days=horizon_days)
    model = risk.train_arrears_model(risk.labelled(risk.loan_features(*tables, cutoff), c.ledger.installments, cutoff).checkpoint())
    print(f"arrears risk: held-out area under the ROC curve {model.holdout_auc if model.holdout_auc is None else round(model.holdout_auc, 3)}")
    return risk.score_current_loans(model, risk.loan_features(*tables, c.as_of))


def arrears_risk_scores_holdout(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2026, 3, 31), as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Forecasts arrears within three months of the cutoff; prints the held-out area under the ROC curve."""
    checkpoint_root(spark)
    scores, auc = history.arrears_forecast(Ledger(spark, root).loan_month_ends, cutoff, as_of)
    print(f"arrears forecast: held-out area under the ROC curve {auc if auc is None else round(auc, 3)}")
    return scores


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    return history.delinquency_roll_rates(Ledger(spark, root).loan_month_ends)


def delinquency_projection(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Loans and principal expected in each days-past-due bucket over the coming months."""
    return history.delinquency_projection(Ledger(spark, root).loan_month_ends, months)


# --- month end --------------------------------------------------------------------


def month_end_history_run(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30), last: str | None = None, target: str | None = None
) -> DataFrame:
    """Closes the month of `as_of`: returns the month-end history with that month's rows replaced by the loans' present state.

    The history comes from the ledger, or from the table that an earlier run wrote to ``last``. The new one is written
    to ``target``, a new folder under the shared checkpoint root unless given, with a subfolder for each month end.
    """
    led = Ledger(spark, root)
    schema = SCHEMAS["loan_month_ends"]
    before = spark.read.schema(schema).parquet(last) if last else led.loan_month_ends
    closed = month_close.loans_at_month_end(led.loans, led.installments, led.payments, as_of)
    path = target or scratch_path(spark, "month_end_history")
    history_now = month_close.history_after_close(before, closed, as_of)
    history_now.hint("rebalance", "month_end").write.partitionBy("month_end").parquet(path)
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def credit_bureau_report(spark: SparkSession, root: str, month_end: dt.date = dt.date(2026, 6, 30), target: str | None = None) -> DataFrame:
    """Writes a month's file for a credit bureau and returns all its records, those it can't use with the reason in `rejected`.

    ``target``, a new folder under the shared checkpoint root unless given, gets two subfolders in one pass:
    ``usable=true`` is the file to send, ``usable=false`` holds the rejected records.
    """
    led = Ledger(spark, root)
    report = month_close.credit_bureau_report(led.loan_month_ends, led.loans, led.customers, month_end)
    path = target or scratch_path(spark, "credit_bureau")
    report.withColumn("usable", F.col("rejected").isNull()).write.partitionBy("usable").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def obligor_exposure(spark: SparkSession, root: str) -> DataFrame:
    """What the lender stands to lose with each person, across all their customer records."""
    led = Ledger(spark, root)
    return exposure.obligor_exposure(led.loans, led.credit_lines, quality.customer_identity_clusters(led.customers))


# --- reconciliation and enquiries ---------------------------------------------------


def installment_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return quality.installment_payment_reconciliation(led.installments, led.payments)


def undelivered_changes(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return delivery.undelivered_changes(led.movements, led.loans, led.delivery_responses, led.service_runs)


def balance_enquiry(spark: SparkSession, root: str, mode: str = "C", instrument_id: int | None = None) -> DataFrame:
    """The main balances of a customer's open loans (mode C), one open loan (R), or the loans changed since the last poll.

    Without an id, mode C takes the customer with the most loans. No rows while the day close runs.
    """
    c = _ctx(spark, root)
    if instrument_id is None:
        busiest = c.ledger.loans.groupBy("customer_id").count().filter("customer_id IS NOT NULL").orderBy(F.desc("count"), "customer_id").first()
        instrument_id = busiest["customer_id"] if busiest else 0
    scope = select_loans(c.ledger, mode, instrument_id, c.as_of)
    if not _business_context(c.ledger.ledger_params).first()["feed_open"]:
        scope = scope.limit(0)
    return report_plan.main_balances(c.ledger, c.as_of, scope, c.options)
