"""Small hand-built ledgers for tests."""

from __future__ import annotations

from types import SimpleNamespace

from loanfeed.sources.schemas import SCHEMAS


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows):
    """All ledger tables; those not given are empty."""
    return SimpleNamespace(**{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})
