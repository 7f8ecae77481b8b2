"""Running aggregates per key that don't put a busy key into one task.

Keys with many rows are cut into ranges along the order of the scan, at places taken from an even sample. The
sample only decides where ranges begin; every row is aggregated. A scan then runs within each range, and a small
table of range totals carries the rest from range to range.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"
COMBINE: dict[str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]] = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, lambda a, b: F.least(a, b)),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
}


def starts_up_to(starts: Column, movement_id: Column) -> Column:
    """How many of the sorted ``starts`` are at most ``movement_id``, by binary search."""
    strides = F.array(*[F.lit(1 << k) for k in reversed(range(24))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda at, stride: F.when(F.try_element_at(starts, at + stride) <= movement_id, at + stride).otherwise(at),
    )


def with_ranges(rows: DataFrame, key: str, order: list[str], split_rows: int = 1_000_000) -> DataFrame:
    """Add the number of each row's range; keys with up to about ``split_rows`` rows have one range.

    The cuts are broadcast: there are at most about ``rows / split_rows`` of them. Scans read the rows several times, so
    they are written to the checkpoint folder.
    """
    step = max(split_rows // 16, 1)
    per_range = -(-split_rows // step)
    at = F.struct(*order)
    sampled = rows.filter(F.pmod(F.xxhash64(*order), F.lit(step)) == 0)
    places = sampled.groupBy(key).agg(F.array_sort(F.collect_set(at)).alias("_places"))
    starts = places.select(key, F.filter("_places", lambda _, i: (i + 1) % per_range == 0).alias("_starts")).filter(F.size("_starts") > 0)
    cut = rows.join(F.broadcast(starts), key, "left").withColumn("_is_cut", F.col("_starts").isNotNull())
    return cut.withColumn(RANGE, F.when(F.col("_is_cut"), starts_up_to(F.col("_starts"), at)).otherwise(0)).drop("_starts").checkpoint()


class Scan(NamedTuple):
    """The ``how`` of ``value`` over all rows of a key up to each row, itself excluded if ``before``; from the last row if ``backwards``."""

    value: str
    how: str = "sum"
    backwards: bool = False
    before: bool = False


def running(rows: DataFrame, key: str, order: list[str], **scans: Scan) -> DataFrame:
    """Add a column for each scan, by its name.

    ``rows`` come from ``with_ranges`` with the same key and order. Rows that tie in the order must not occur. Without
    any row to look at, a sum is 0 and the others are null.
    """

    def over(scan: Scan, by: list[str], within: list[str], last: int) -> Window:
        ordered = [F.col(c).desc() if scan.backwards else F.col(c).asc() for c in by]
        return Window.partitionBy(*within).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, last)

    total = {name: COMBINE[s.how][0](F.col(s.value)) for name, s in scans.items()}
    totals = rows.filter("_is_cut").groupBy(key, RANGE).agg(*[t.alias(name) for name, t in total.items()])
    carried = totals.select(key, RANGE, *[COMBINE[s.how][0](F.col(name)).over(over(s, [RANGE], [key], -1)).alias(f"_{name}_carried") for name, s in scans.items()])
    joined = rows.join(F.broadcast(carried), [key, RANGE], "left")
    found = {name: COMBINE[s.how][1](total[name].over(over(s, order, [key, RANGE], -1 if s.before else 0)), F.col(f"_{name}_carried")) for name, s in scans.items()}
    return joined.select(*rows.columns, *[c.alias(name) for name, c in found.items()])
