"""Texts of an Arrow batch as NumPy arrays, read in windows of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = 1000
WINDOW = 1_000_000  # bytes looked at together; one text may span many windows


def use_small_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold at most `BATCH_ROWS` rows: whole texts travel in them, and some are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry for the end).

    A null reads as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def add_by_text(total: np.ndarray, starts: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Add `values`, which lie at the rising byte positions `at`, to the rows of the texts they lie in."""
    if len(at):
        row = np.searchsorted(starts, at, side="right") - 1
        first = np.flatnonzero(np.diff(row, prepend=-1))
        total[row[first]] += np.add.reduceat(values, first, axis=0)


def windows(data: np.ndarray, separators: np.ndarray, size: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Cut bytes into windows that end after a separator where one is near (`separators`: 256 booleans)."""
    lo = 0
    while lo < len(data):
        hi = min(lo + size, len(data))
        if hi < len(data):
            near = np.flatnonzero(separators[data[max(lo, hi - size // 4) : hi]])
            hi = max(lo, hi - size // 4) + int(near[-1]) + 1 if len(near) else hi
        yield lo, hi
        lo = hi
