"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType

from loanfeed.sources.schemas import MONEY

# Loan statuses that mean the loan is finished: paid, cancelled, written off.
CLOSED_LOAN_STATUSES = ("P", "C", "K")
# Installment statuses in arrears (A) or overdue (B); P is paid.
ARREARS_STATUSES = ("A", "B")
PAID_STATUS = "P"
# Product ids reported under a fixed product code instead of their number.
PRODUCT_CODES = {1007: "L24", 1008: "L25"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """A code compared after trimming blanks and upper-casing; null stays null."""
    return F.upper(F.trim(col(c)))


def sum_parts(*parts: str | Column, dtype: DataType = MONEY) -> Column:
    """Sum of balance parts, null if any part is null, cast to ``dtype``."""
    total = reduce(lambda a, b: a + b, [col(p) for p in parts])
    return total.cast(dtype)


def is_open_loan(status: str | Column = "status") -> Column:
    """True for a known status that is not paid, cancelled or written off."""
    s = norm_code(status)
    return s.isNotNull() & ~s.isin(*CLOSED_LOAN_STATUSES)


def status_code(status: str | Column = "status") -> Column:
    """Account status code: paid 0002, cancelled 0008, anything else 0001."""
    s = norm_code(status)
    return (
        F.when(s == F.lit("P"), F.lit("0002"))
        .when(s == F.lit("C"), F.lit("0008"))
        .otherwise(F.lit("0001"))
    )


def product_code(product_id: str | Column = "product_id", mapping: dict[int, str] | None = None) -> Column:
    """Product code: a mapped code for some products, else the id as text."""
    mapping = PRODUCT_CODES if mapping is None else mapping
    expr = None
    pid = col(product_id)
    for number, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(pid == F.lit(number), F.lit(code))
    text = pid.cast("string")
    return text if expr is None else expr.otherwise(text)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an integer."""
    return F.datediff(col(later), col(earlier)).cast("int")


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)).cast("double") / F.lit(1_000_000.0)


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero (decimal HALF_UP), as money rounding expects."""
    return F.round(c, scale)


CENT = Decimal("0.01")


def to_cents(amount: str | Column) -> Column:
    """A money amount as a whole number of cents (exact for two-decimal money).

    Sums of many money values run on 64-bit integers instead of wide
    decimals; an overflow raises an error under ANSI mode, it never wraps.
    """
    return (col(amount) * F.lit(100)).cast(LongType())


def sum_cents(*amounts: str | Column) -> Column:
    """Sum of money amounts in cents; null amounts count as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(to_cents(a), F.lit(0)) for a in amounts])


def decimal_literal(value) -> Column:
    """An exact decimal literal, written as SQL (much cheaper to build than a Python Decimal literal)."""
    return F.expr(f"{Decimal(str(value))}BD")


def from_cents(cents: str | Column) -> Column:
    """Cents back to an exact two-decimal amount."""
    return col(cents).cast(DecimalType(20, 0)) * decimal_literal(CENT)


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone, independent of the session and machine time zones."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
