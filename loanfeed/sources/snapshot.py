"""Loading a ledger snapshot: declared types, normalised codes, quarantine of keyless rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loanfeed.functions.columns import norm_code
from loanfeed.sources.ledger import conform
from loanfeed.sources.schemas import CODE_COLUMNS, KEY_COLUMNS

SNAPSHOT_TABLES = (
    "loans",
    "installments",
    "payments",
    "movements",
    "customers",
    "credit_lines",
    "products",
    "frequencies",
    "loan_xref",
)


class SourceUnreachable(RuntimeError):
    """A source table could not be read; the load stops."""


def _read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise SourceUnreachable(f"cannot read table {name} at {path}: {exc}") from exc


def normalise_codes(df: DataFrame, name: str) -> DataFrame:
    """Status and frequency codes trimmed and upper-cased; other columns unchanged."""
    codes = {c: norm_code(c) for c in CODE_COLUMNS.get(name, [])}
    return df.withColumns(codes) if codes else df


def load_snapshot(
    spark: SparkSession, source_root: str, target_root: str, tables=SNAPSHOT_TABLES
) -> DataFrame:
    """Loads each table into ``<target>/loaded/<table>`` and keyless rows into
    ``<target>/quarantine/<table>`` (with a ``table_name`` column); returns counts per table.

    Every source is opened before anything is written, so an unreachable
    source fails the run without a partial load. The quarantine pass filters
    on ``key IS NULL``, which Parquet row-group null counts let the scan skip
    almost entirely. Counts are read back from the written files.
    """
    source_root = source_root.rstrip("/")
    target_root = target_root.rstrip("/")
    sources = {name: _read_source(spark, f"{source_root}/{name}.parquet", name) for name in tables}
    counts = []
    for name, raw in sources.items():
        typed = normalise_codes(conform(raw, name), name)
        missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEY_COLUMNS[name]])
        loaded_path = f"{target_root}/loaded/{name}"
        quarantine_path = f"{target_root}/quarantine/{name}"
        typed.filter(~missing).write.mode("overwrite").parquet(loaded_path)
        typed.filter(missing).withColumn("table_name", F.lit(name)).write.mode("overwrite").parquet(quarantine_path)
        loaded = spark.read.parquet(loaded_path).select(F.lit(1).alias("_l"), F.lit(0).alias("_q"))
        quarantined = spark.read.parquet(quarantine_path).select(F.lit(0).alias("_l"), F.lit(1).alias("_q"))
        counts.append(
            loaded.unionByName(quarantined).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).cast(LongType()).alias("rows_read"),
                F.coalesce(F.sum("_l"), F.lit(0)).cast(LongType()).alias("rows_loaded"),
                F.coalesce(F.sum("_q"), F.lit(0)).cast(LongType()).alias("rows_quarantined"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)
