"""One run of the balance feed: poll, report, deliver, audit, then move the cursor.

The cursor moves to the poll's high-water mark only after the feed replies
have been stored, so a run that dies midway is simply polled again; records
are delivered at least once and carry an idempotency key. Replies that
failed are found later with ``failed_delivery_resend`` and can be passed as
``resend`` to the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfeed.operators.delivery import AUDIT_ENDPOINT, FEED_ENDPOINT
from loanfeed.operators.monitoring import is_active_at
from loanfeed.plans.delivery import DEFAULT_CONCURRENCY, DEFAULT_TIMEOUT, DeliveryResult, deliver, to_payloads
from loanfeed.plans.incremental import CursorStore, incremental_report
from loanfeed.plans.report import ReportOptions, portfolio_balance_report


def run_feed(
    spark: SparkSession,
    tables,
    state_path: str,
    run_id: int,
    transport,
    options: ReportOptions = ReportOptions(),
    feed_endpoint: str = FEED_ENDPOINT,
    audit_endpoint: str | None = AUDIT_ENDPOINT,
    timeout: float = DEFAULT_TIMEOUT,
    concurrency: int = DEFAULT_CONCURRENCY,
    resend: DataFrame | None = None,
    now: dt.datetime | None = None,
    clock_gate: Callable[[dt.datetime], bool] = is_active_at,
) -> DeliveryResult:
    """Delivers the records of loans changed since the stored cursor (plus ``resend`` keys).

    Nothing is sent, and the cursor stays, while the day close runs or ``clock_gate`` is closed at ``now``.

    ``state_path`` holds the cursor log and the stored replies of every run.
    """
    now = now or dt.datetime.now()
    cursors = CursorStore(spark, f"{state_path.rstrip('/')}/cursor")
    poll = incremental_report(tables, cursors.read(), now, options)
    is_open = poll.feed_open and clock_gate(now)
    records = poll.records if is_open else poll.records.limit(0)
    if resend is not None and is_open:
        again = resend.select(F.col("object_key").cast("long").alias("loan_id"))
        scope = poll.changed.select("loan_id").unionByName(again).distinct()
        records = portfolio_balance_report(tables, poll.as_of, now, scope=scope, options=options)
    result = deliver(
        spark,
        to_payloads(records),
        run_id,
        f"{state_path.rstrip('/')}/deliveries",
        transport,
        feed_endpoint,
        audit_endpoint,
        timeout,
        concurrency,
        now,
    )
    if is_open:
        cursors.advance(poll.high_water)
    return result
