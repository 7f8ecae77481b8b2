"""The change feed as a stream: movements in, balance records delivered per micro-batch.

Each micro-batch of new movements names the loans that changed. The ledger
tables are reopened for the batch, the loans are reported at the business
date and delivered with their audit entries (``plans.delivery``), using the
batch id as the run id: a batch replayed after a restart writes to the same
folders and sends the same idempotency keys.

Unlike a same-day poll, a movement recorded days after its operation date
still triggers a fresh record of its loan. While the ledger's day close runs,
and outside active hours, nothing is sent: the batch's loans are kept as
pending and sent with the next open batch, because returning early from
``foreachBatch`` would otherwise lose them.

A stream without new rows runs no batch, and held loans would wait for the
next movement. So the movements are joined by a clock: a source that has one
row at every trigger, so that each trigger runs a batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from loanfeed.operators.delivery import AUDIT_ENDPOINT, FEED_ENDPOINT, accepted_state
from loanfeed.operators.monitoring import is_active_at
from loanfeed.plans.delivery import DEFAULT_CONCURRENCY, DEFAULT_TIMEOUT, deliver, to_payloads
from loanfeed.plans.report import ReportOptions, portfolio_balance_report
from loanfeed.session import path_exists
from loanfeed.sources.ledger import business_context
from loanfeed.sources.schemas import SCHEMAS

PENDING_SCHEMA = StructType([StructField("loan_id", LongType()), StructField("batch_id", LongType())])


def _pending_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Loans left pending by the previous batch.

    Batch ids are consecutive and every batch writes its pending folder before
    it completes, so only the previous batch's folder is read, however long
    the stream has run. If that folder is gone, loans are too, and reading fails.
    """
    if batch_id == 0:
        return spark.createDataFrame([], PENDING_SCHEMA).select("loan_id")
    return spark.read.schema(PENDING_SCHEMA).parquet(f"{path}/batch_id={batch_id - 1}").select("loan_id")


def with_clock(movements: DataFrame) -> DataFrame:
    """The loan ids of a stream of movements, and one null at every trigger."""
    ticks = movements.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return movements.select("loan_id").unionByName(ticks.select(F.lit(None).cast(LongType()).alias("loan_id")))


def start_balance_updates(
    movements: DataFrame,
    open_tables: Callable[[], object],
    state_path: str,
    checkpoint_path: str,
    transport,
    options: ReportOptions = ReportOptions(),
    feed_endpoint: str = FEED_ENDPOINT,
    audit_endpoint: str | None = AUDIT_ENDPOINT,
    timeout: float = DEFAULT_TIMEOUT,
    concurrency: int = DEFAULT_CONCURRENCY,
    clock_gate: Callable[[dt.datetime], bool] = is_active_at,
    trigger: dict | None = None,
    as_of: dt.date | None = None,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> StreamingQuery:
    """Starts the feed over a stream of movements.

    ``open_tables`` returns the ledger tables (reopened for every batch so
    each batch sees current balances); ``clock_gate`` says whether the feed
    may send at the time that ``clock`` tells. Loans are reported as of
    ``as_of``, by default the ledger's business date at the time of the batch.
    """
    state = state_path.rstrip("/")
    pending_path = f"{state}/pending"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = clock()
        tables = open_tables()
        ctx = business_context(tables.ledger_params).first()
        day = as_of or ctx["business_date"]
        arrived = batch.select("loan_id").filter(F.col("loan_id").isNotNull())
        changed = arrived.unionByName(_pending_before(spark, pending_path, batch_id)).distinct()
        is_open = bool(ctx["feed_open"]) and clock_gate(now) and day is not None
        if not is_open or changed.isEmpty():
            changed.withColumn("batch_id", F.lit(batch_id).cast(LongType())).write.mode("overwrite").parquet(
                f"{pending_path}/batch_id={batch_id}"
            )
            return
        records = portfolio_balance_report(tables, day, now, scope=changed, options=options)
        deliver(
            spark,
            to_payloads(records),
            batch_id,
            f"{state}/deliveries",
            transport,
            feed_endpoint,
            audit_endpoint,
            timeout,
            concurrency,
            now,
        )
        empty = spark.createDataFrame([], PENDING_SCHEMA)
        empty.write.mode("overwrite").parquet(f"{pending_path}/batch_id={batch_id}")

    return (
        with_clock(movements)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "180 seconds"}))
        .start()
    )


def delivered_responses(spark: SparkSession, state_path: str) -> DataFrame:
    """Every feed reply stored by the stream so far, with the batch id as run id; no rows before the first delivery."""
    path = f"{state_path.rstrip('/')}/deliveries/responses"
    schema = SCHEMAS["delivery_responses"]
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def current_balances(spark: SparkSession, state_path: str, movements: DataFrame) -> DataFrame:
    """The main figures of the record that each loan's endpoint last accepted, with the loan's newest movement."""
    fields = {
        "customer_id": ("IdentificadorPartner", "BIGINT"),
        "status_code": ("EstatusCuenta", "STRING"),
        "credit_limit": ("LimiteCredito", "DECIMAL(12,2)"),
        "principal_balance": ("SaldoCuenta", "DECIMAL(12,2)"),
        "overdue_principal": ("VencidoCapital", "DECIMAL(12,2)"),
        "days_past_due": ("DiasVencido", "INT"),
        "due_this_month": ("PagoMes00", "DECIMAL(12,2)"),
        "last_principal_payment_date": ("FechaUltimoPagoCapital", "DATE"),
    }
    accepted = accepted_state(delivered_responses(spark, state_path), FEED_ENDPOINT)
    record = F.from_json("payload", ", ".join(f"{name} STRING" for name, _ in fields.values()))
    newest = movements.groupBy("loan_id").agg(F.max("movement_id").alias("last_movement_id"))
    read = accepted.select(F.col("object_key").alias("loan_id"), record.alias("r")).join(newest, "loan_id")
    return read.select("loan_id", "last_movement_id", *[F.col(f"r.{name}").cast(kind).alias(c) for c, (name, kind) in fields.items()])
