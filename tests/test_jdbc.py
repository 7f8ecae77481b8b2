"""The ledger read over JDBC (embedded in-memory Derby, no server) gives the same report as Parquet."""

import datetime as dt

import pytest

from loanfeed.plans.report import portfolio_balance_report
from loanfeed.sources.jdbc import JdbcLedger, read_jdbc_table
from loanfeed.sources.ledger import Ledger
from loanfeed.sources.snapshot import SourceUnreachable
from tests.compare import normalise
from tests.conftest import data_dir

URL = "jdbc:derby:memory:ledger_test;create=true"
DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
TABLES = ["loans", "installments", "payments", "customers", "credit_lines", "products", "frequencies", "ledger_params"]


def test_report_from_database_equals_report_from_files(spark):
    files = Ledger(spark, data_dir("sf0.001"))
    for t in TABLES:
        files.table(t).write.mode("overwrite").jdbc(URL, t.upper(), properties=DRIVER)
    db = JdbcLedger(spark, URL, DRIVER, num_partitions=3)
    assert db.installments.rdd.getNumPartitions() == 3
    when = dt.datetime(2026, 6, 30, 8)
    as_of = dt.date(2026, 6, 30)
    a = portfolio_balance_report(files, as_of, when).collect()
    b = portfolio_balance_report(db, as_of, when).collect()
    assert len(a) > 0 and normalise(a) == normalise(b)


def test_unreachable_source_fails(spark):
    with pytest.raises(SourceUnreachable):
        read_jdbc_table(spark, "jdbc:derby:memory:absent_db", "LOANS", "loans", DRIVER)
