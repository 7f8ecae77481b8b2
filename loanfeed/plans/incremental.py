"""One poll of the change feed: the loans changed since the stored cursor, reported.

A poll fixes the business date and the high-water mark once, selects the
loans with a movement of that date in ``(cursor, high_water]``, reports them
and returns the new cursor. The cursor is moved only after the records have
been delivered and their replies stored (see ``plans.delivery``), and only
forward; a closed day-close gate or a date with no movement leaves it alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from loanfeed.operators.movements import changed_loans, movement_high_water
from loanfeed.plans.report import ReportOptions, portfolio_balance_report
from loanfeed.session import child_folders
from loanfeed.sources.ledger import business_context

COMMIT_SCHEMA = StructType(
    [StructField("value", LongType(), False), StructField("committed_at", TimestampNTZType(), False)]
)


class CursorStore:
    """Feed cursors kept as an append-only commit log of Parquet files.

    Plain Parquet has no in-place update, so each advance appends a commit row
    under ``service_id=<s>/key_id=<k>/day=<date>``. A cursor only moves
    forward, so the newest day folder holding a commit has the current value:
    a read lists the key's day folders and opens only that one, however many
    polls the log holds. A day folder left without rows by a failed write is
    skipped, never read as 0.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _key_path(self, service_id: int, key_id: int) -> str:
        return f"{self.path}/service_id={int(service_id)}/key_id={int(key_id)}"

    def _days(self, service_id: int, key_id: int) -> list[str]:
        """The key's day folder names, oldest first."""
        return child_folders(self.spark, self._key_path(service_id, key_id), "day=")

    def _latest(self, service_id: int, key_id: int) -> tuple[int, str | None]:
        """(current value, newest day folder with a commit); (0, None) before the first commit."""
        for day in reversed(self._days(service_id, key_id)):
            folder = f"{self._key_path(service_id, key_id)}/{day}"
            try:
                value = self.spark.read.schema(COMMIT_SCHEMA).parquet(folder).agg(F.max("value")).first()[0]
            except Exception as exc:
                if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                    continue
                raise
            if value is not None:
                return int(value), day
        return 0, None

    def read(self, service_id: int = 1, key_id: int = 1) -> int:
        return self._latest(service_id, key_id)[0]

    def advance(self, high_water: int | None, service_id: int = 1, key_id: int = 1) -> int:
        """Stores ``high_water`` if it moves the cursor forward; returns the cursor."""
        current, newest = self._latest(service_id, key_id)
        if high_water is None or high_water <= current:
            return current
        now = dt.datetime.now()
        day = f"day={now.date().isoformat()}"
        # A clock set back must not file the commit before the newest one.
        day = max(day, newest) if newest else day
        row = [(int(high_water), now)]
        target = f"{self._key_path(service_id, key_id)}/{day}"
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(target)
        return int(high_water)


@dataclass
class Poll:
    """What one poll selected and reported."""

    as_of: dt.date
    cursor: int
    high_water: int | None
    feed_open: bool
    changed: DataFrame
    records: DataFrame


def select_loans(tables, mode: str, instrument_id: int, as_of: dt.date, cursor: int = 0, high_water: int | None = None) -> DataFrame:
    """The loans a report covers: ``C`` a customer's open loans, ``R`` one open loan, else changed loans.

    Mode ``T`` (or any other letter) with an id other than 0 selects nothing.
    """
    from loanfeed.plans.report import open_loans

    loans = tables.loans
    if mode == "C":
        return open_loans(loans).filter(F.col("customer_id") == F.lit(instrument_id)).select("loan_id")
    if mode == "R":
        return open_loans(loans).filter(F.col("loan_id") == F.lit(instrument_id)).select("loan_id")
    changed = changed_loans(tables.movements, as_of, cursor, high_water).select("loan_id")
    return changed if instrument_id == 0 else changed.limit(0)


def incremental_report(
    tables,
    cursor: int,
    generated_at: dt.datetime,
    options: ReportOptions = ReportOptions(),
    as_of: dt.date | None = None,
) -> Poll:
    """Plans one poll: gate, high-water mark, changed loans and their records.

    The gate and the high-water mark are read once on the driver (one row
    each); everything else stays lazy. With the gate closed, or no movement
    on the date, the poll selects nothing.
    """
    ctx = business_context(tables.ledger_params).first()
    as_of = as_of or ctx["business_date"]
    high = movement_high_water(tables.movements, as_of).first()["high_water"]
    feed_open = bool(ctx["feed_open"])
    changed = changed_loans(tables.movements, as_of, cursor, high)
    if not feed_open or high is None:
        changed = changed.limit(0)
    records = portfolio_balance_report(tables, as_of, generated_at, scope=changed.select("loan_id"), options=options)
    return Poll(as_of, cursor, high, feed_open, changed, records)
