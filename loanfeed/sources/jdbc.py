"""Reading the ledger from a relational database over JDBC.

Large tables are read in parallel ranges of their key column: the bounds
come from one MIN/MAX aggregate pushed down to the database, and each Spark
task reads one range. Every table is conformed to the declared schema, so the
rest of the library sees the same DataFrames as with Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfeed.sources.ledger import Ledger, conform
from loanfeed.sources.schemas import SCHEMAS
from loanfeed.sources.snapshot import SourceUnreachable

# Integer key used to split each large table into parallel ranges.
PARTITION_KEYS = {
    "loans": "loan_id",
    "installments": "loan_id",
    "payments": "loan_id",
    "movements": "movement_id",
    "customers": "customer_id",
    "credit_lines": "credit_line_id",
    "service_runs": "run_id",
    "delivery_responses": "run_id",
}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """One table, conformed to the declared schema of ``name``; fails if the source is unreachable."""
    options = {"url": url, **(properties or {})}
    try:
        reader = spark.read.format("jdbc").options(**options)
        if partition_column:
            # The database finds the bounds; one row comes back.
            column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(partition_column)
            query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
            bounds = reader.option("dbtable", query).load().first()
            lo, hi = bounds[0], bounds[1]
            if lo is not None and hi is not None and hi > lo:
                reader = (
                    spark.read.format("jdbc")
                    .options(**options)
                    .option("partitionColumn", partition_column)
                    .option("lowerBound", str(int(lo)))
                    .option("upperBound", str(int(hi) + 1))
                    .option("numPartitions", str(num_partitions))
                )
        df = reader.option("dbtable", table).load()
    except Exception as exc:
        raise SourceUnreachable(f"cannot read table {table} from {url}: {exc}") from exc
    return conform(df, name) if name in SCHEMAS else df


class JdbcLedger(Ledger):
    """The ledger read from a database; table names map to database tables (upper-cased by default)."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        table_names: dict[str, str] | None = None,
        num_partitions: int = 8,
    ):
        super().__init__(spark, url)
        self.url = url
        self.properties = properties or {}
        self.table_names = table_names or {}
        self.num_partitions = num_partitions

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            db_table = self.table_names.get(name, name.upper())
            self._frames[name] = read_jdbc_table(
                self.spark,
                self.url,
                db_table,
                name,
                self.properties,
                PARTITION_KEYS.get(name),
                self.num_partitions,
            )
        return self._frames[name]
