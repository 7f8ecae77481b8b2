"""SentencePiece encoding and decoding of text columns."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from loanfeed.llm.piece_transducer import Transducer, Vocabulary, decode as decode_pieces, spelling
from loanfeed.llm.text_arrays import WINDOW

MODEL_NAME = "piece_bpe_32k.model"


def read_model(model_file: str | None = None) -> bytes:
    """A SentencePiece model, by default the one in the folder that TOKENIZER_DIR names.

    It is read once where the job is planned and sent along with it; executors open no file.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def transducer(model: bytes) -> Transducer:
    """Compiled once in each Python worker and kept for its later tasks."""
    return Transducer(Vocabulary.parse(model))


@lru_cache(maxsize=2)
def spelled_pieces(model: bytes) -> list[bytes]:
    """All that decoding needs, which is far smaller than the transducer."""
    return spelling(Vocabulary.parse(model))


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of each text, as the model's own encoder gives them. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = transducer(model)
        for batch in batches:
            ids, counts = [np.zeros(0, np.int32)], []
            for texts in _slices(batch):
                found, starts = machine.encode(texts)
                ids.append(found)
                counts.append(np.diff(starts))
            ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return encoded(text)


def _slices(batch: pa.Array, size: int = WINDOW // 2) -> Iterator[list[str]]:
    """The texts of a batch in turn, about `size` characters together."""
    part, total = [], 0
    for text in batch:
        part.append(text.as_py() or "")
        total += len(part[-1])
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def decode(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for, as the model's normaliser left it. Null ids give an empty text; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = spelled_pieces(model)
        for batch in batches:
            yield pa.array([decode_pieces(np.asarray(row.values).tolist(), spelled) if row.is_valid else "" for row in batch], pa.string())

    return decoded(ids)
