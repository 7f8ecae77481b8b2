"""Overdue principal by aging band.

Installments past their payable date are aged in days and placed in bands of
days late. Bands are a short list given as Python data, so a band is found
with one CASE expression inside whole-stage codegen instead of a range join;
per-loan band columns come from one conditional aggregation (one shuffle on
``loan_id`` with map-side partial sums, which also absorbs a hot loan).
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loanfeed.functions.columns import as_date, days_between, from_cents, sum_parts, to_cents
from loanfeed.sources.schemas import MONEY


class Band(NamedTuple):
    band_id: int
    lower: int
    upper: int
    label: str


# Aging bands of days late, both limits inclusive: 1-30, 31-60, 61-90 and over 90.
DEFAULT_BANDS = (
    Band(1, 1, 30, "VDO30"),
    Band(2, 31, 60, "VDO60"),
    Band(3, 61, 90, "VDO90"),
    Band(4, 91, 99999999, "VDOM90"),
)


def _check_bands(bands) -> tuple[Band, ...]:
    bands = tuple(Band(*b) for b in bands)
    ordered = sorted(bands, key=lambda b: b.lower)
    for a, b in zip(ordered, ordered[1:]):
        if b.lower <= a.upper:
            raise ValueError(f"aging bands {a.label} and {b.label} overlap")
    return bands


def aging_bands(spark: SparkSession, bands=DEFAULT_BANDS) -> DataFrame:
    """The band table: id, inclusive lower and upper day limits, label."""
    schema = StructType(
        [
            StructField("band_id", IntegerType(), False),
            StructField("lower", IntegerType(), False),
            StructField("upper", IntegerType(), False),
            StructField("label", StringType(), False),
        ]
    )
    return spark.createDataFrame([tuple(b) for b in _check_bands(bands)], schema)


def band_of(days: Column, bands=DEFAULT_BANDS) -> Column:
    """The id of the band holding ``days`` (null when none does)."""
    expr = None
    for b in _check_bands(bands):
        cond = days.between(F.lit(b.lower), F.lit(b.upper))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(b.band_id))
    return expr


def label_of(band_id: Column, bands=DEFAULT_BANDS) -> Column:
    expr = None
    for b in _check_bands(bands):
        expr = (F.when if expr is None else expr.when)(band_id == F.lit(b.band_id), F.lit(b.label))
    return expr


def installment_aging(installments: DataFrame, as_of: dt.date) -> DataFrame:
    """Installments past their payable date, whatever their status.

    ``days_late`` is the business date minus the payable date (at least 1);
    ``outstanding_principal`` sums the four principal parts, null if any is.
    The date filter is written on the bare column so it reaches the scan.
    """
    d = as_date(as_of)
    return installments.filter(F.col("payable_date") < d).select(
        "loan_id",
        "installment_id",
        "payable_date",
        "status",
        days_between(d, "payable_date").alias("days_late"),
        sum_parts("cap_current", "cap_late", "cap_overdue", "cap_not_payable").alias("outstanding_principal"),
    )


def assign_bands(aged: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Adds ``band_id`` and ``label``; rows outside every band are dropped."""
    banded = aged.withColumn("band_id", band_of(F.col("days_late"), bands))
    return banded.filter(F.col("band_id").isNotNull()).withColumn("label", label_of(F.col("band_id"), bands))


def _band_total(values: Column, scale: int | None) -> Column:
    total = F.sum(values)
    return F.round(total, scale) if scale is not None else total


def aging_by_band(aged: DataFrame, bands=DEFAULT_BANDS, band_scale: int | None = 0) -> DataFrame:
    """Per loan and band: installments and their outstanding principal.

    The sum ignores nulls (null if all are null) and is rounded half away
    from zero to ``band_scale`` decimals; ``None`` keeps the exact cents.
    """
    banded = assign_bands(aged, bands)
    out = banded.groupBy("loan_id", "band_id").agg(
        F.count(F.lit(1)).alias("installments"),
        _band_total(F.col("outstanding_principal"), band_scale).cast(MONEY).alias("outstanding_principal"),
    )
    return out.select(
        F.col("loan_id").cast(LongType()),
        F.col("band_id").cast(IntegerType()),
        label_of(F.col("band_id"), bands).alias("label"),
        "installments",
        "outstanding_principal",
    )


def band_columns(band_id: Column, amount_cents: Column, bands=DEFAULT_BANDS, band_scale: int | None = 0) -> list[Column]:
    """Aggregate expressions, one zero-filled column per band label.

    ``band_id`` and ``amount_cents`` are per-row columns computed before the
    aggregation (see ``band_of`` and ``to_cents``), so each aggregate is an
    integer compare and a 64-bit sum. Used by the aging pivot and by the
    balance report's installment summary, so both round the same way.
    """
    cols = []
    for b in _check_bands(bands):
        total = from_cents(F.sum(F.when(band_id == F.lit(b.band_id), amount_cents)))
        if band_scale is not None:
            total = F.round(total, band_scale)
        cols.append(F.coalesce(total.cast(MONEY), F.lit(0).cast(MONEY)).alias(b.label))
    return cols


def aging_pivot(aged: DataFrame, bands=DEFAULT_BANDS, band_scale: int | None = 0) -> DataFrame:
    """One row per aged loan with a zero-filled column per band.

    Written as a single conditional aggregation: the same result as grouping
    by loan and band and pivoting, with one shuffle instead of two.
    """
    pre = aged.select(
        "loan_id",
        band_of(F.col("days_late"), bands).alias("_band"),
        to_cents("outstanding_principal").alias("_cents"),
    )
    return pre.groupBy("loan_id").agg(*band_columns(F.col("_band"), F.col("_cents"), bands, band_scale))


def aging_pivot_cents(aged: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """The aging pivot with exact sums to the cent."""
    return aging_pivot(aged, bands, band_scale=None)
