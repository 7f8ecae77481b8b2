"""Reading the ledger tables with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfeed.sources.schemas import SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` cast to their declared types.

    Casts that are no-ops are removed by the optimizer, so column pruning and
    filter pushdown still reach the Parquet scan.
    """
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Ledger:
    """Lazy access to the tables stored as ``<root>/<table>.parquet``.

    Each table is a DataFrame over the files, conformed to the declared
    schema; nothing is read until an action runs. A ledger object stands for
    one snapshot of the files: build a new one to see files added later.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; files are listed and the schema read once per ledger."""
        if name not in self._frames:
            df = self.spark.read.parquet(self.path(name))
            self._frames[name] = conform(df, name) if name in SCHEMAS else df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def param_value(params: DataFrame, key: str) -> Column:
    """Aggregate expression picking the value stored under ``key`` (null if absent)."""
    return F.max(F.when(F.col("key") == F.lit(key), F.col("value")))


def business_context(params: DataFrame) -> DataFrame:
    """One row: the business date, the raw day-close flag and whether the feed may run.

    The feed is open only when the day-close flag, trimmed, equals ``N`` in any
    case; a missing key, a null or any other value keeps it closed.
    """
    row = params.agg(
        F.try_to_date(param_value(params, "business_date"), "yyyy-MM-dd").alias("business_date"),
        param_value(params, "day_close_running").alias("day_close_flag"),
    )
    return row.withColumn(
        "feed_open",
        F.coalesce(F.upper(F.trim(F.col("day_close_flag"))) == F.lit("N"), F.lit(False)),
    )


def read_params(params: DataFrame) -> dict[str, str]:
    """The key/value parameter table as a dict (a handful of rows)."""
    return {r["key"]: r["value"] for r in params.select("key", "value").collect()}


def business_date(params: DataFrame) -> dt.date:
    """The ledger's business date, fixed once per run on the driver."""
    value = business_context(params).select("business_date").first()[0]
    if value is None:
        raise ValueError("ledger_params has no valid business_date")
    return value
