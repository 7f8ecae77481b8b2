"""Exactly-once table sinks for ``foreachBatch``.

A micro-batch replayed after a restart has the same batch id, so writing
each batch's rows to ``<path>/batch_id=<id>`` with overwrite makes the write
idempotent. Readers rebuild the current table from those folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from loanfeed.session import child_folders, path_exists


class UpdateLog:
    """Rows changed by each micro-batch; the current table keeps each key's newest row.

    With ``keys`` and ``compact_every`` set, every ``compact_every``-th batch
    also stores the current table as of that batch under
    ``_snapshots/snapshot=<id>`` (built from the previous snapshot and the
    batches after it). Readers then open the newest complete snapshot and only
    the batches after it, so reading does not slow down as the stream runs.
    A replayed batch rewrites the same snapshot, so it stays idempotent.
    """

    def __init__(self, path: str, keys: list[str] | None = None, compact_every: int = 0):
        if compact_every and not keys:
            raise ValueError("compaction needs the key columns")
        self.path = path.rstrip("/")
        self.keys = list(keys or [])
        self.compact_every = compact_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _snapshot_root(self) -> str:
        return f"{self.path}/_snapshots"

    def writer(self) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(self.batch_path(batch_id))
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                current = self.latest(batch.sparkSession, self.keys, upto=batch_id, with_batch_id=True)
                current.write.mode("overwrite").parquet(f"{self._snapshot_root()}/snapshot={batch_id}")

        return write

    def all_batches(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema.add("batch_id", "long"))
        return reader.parquet(self.path)

    def _newest_snapshot(self, spark: SparkSession, below: int | None) -> int | None:
        """Id of the newest complete snapshot (older than batch ``below`` when given)."""
        root = self._snapshot_root()
        ids = [int(n.split("=", 1)[1]) for n in child_folders(spark, root, "snapshot=")]
        for sid in sorted((i for i in ids if below is None or i < below), reverse=True):
            if path_exists(spark, f"{root}/snapshot={sid}/_SUCCESS"):
                return sid
        return None

    def _rows(self, spark: SparkSession, upto: int | None) -> DataFrame:
        """Snapshot rows (if any) and the batch rows after it, each with its ``batch_id``.

        With ``upto`` only batches up to it count, and only snapshots older
        than it, so rebuilding the snapshot of batch ``upto`` never reads itself.
        """
        snapshot = self._newest_snapshot(spark, upto)
        if snapshot is None and upto is None:
            return self.all_batches(spark).withColumn("batch_id", F.col("batch_id").cast(LongType()))
        ids = [int(n.split("=", 1)[1]) for n in child_folders(spark, self.path, "batch_id=")]
        after = [b for b in ids if (snapshot is None or b > snapshot) and (upto is None or b <= upto)]
        parts = []
        if snapshot is not None:
            parts.append(spark.read.parquet(f"{self._snapshot_root()}/snapshot={snapshot}"))
        if after:
            parts.append(spark.read.option("basePath", self.path).parquet(*[self.batch_path(b) for b in after]))
        rows = parts[0]
        for more in parts[1:]:
            rows = rows.unionByName(more)
        return rows.withColumn("batch_id", F.col("batch_id").cast(LongType()))

    def latest(
        self, spark: SparkSession, keys: list[str], upto: int | None = None, with_batch_id: bool = False
    ) -> DataFrame:
        """Per key, the row of the greatest batch id that changed it (up to batch ``upto``)."""
        rows = self._rows(spark, upto)
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        newest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"), F.max("batch_id").alias("batch_id")
        )
        extra = ["batch_id"] if with_batch_id else []
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], *extra)


def file_stream(
    spark: SparkSession, folder: str, pattern: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``folder`` matching ``pattern`` read as a stream."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
