"""Text quality as a logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

A text is read as tokens: runs of letters, of digits, and of other signs. A token that repeats one of
the two before it is read as "repeated", so that repetition looks alike whatever is repeated. Tokens
and pairs of neighbours are hashed to weights; the score is the logistic function of their mean
weight, a sparse dot product with the text's n-gram frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loanfeed.llm.text_arrays import WINDOW, add_by_text, text_bytes, windows

BUCKETS = 1 << 18
#: Kinds of bytes: 0 blank, 1 letter (any byte beyond ASCII too), 2 digit, 3 other sign.
KIND = np.array([1 if b >= 0x80 or chr(b).isalpha() else 2 if chr(b).isdigit() else 0 if b <= 0x20 else 3 for b in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15
REPEATED = np.uint64(0xD1B54A32D192ED03)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def tokens(data: np.ndarray, starts: np.ndarray, lo: int, power: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens begin in a window of bytes, and their hashes. Texts that begin at `starts` share no token.

    A token's hash is a difference of running sums of bytes times powers, shifted back to its place.
    """
    kind = KIND[data]
    edge = np.append(kind[1:] != kind[:-1], True)
    new = starts[np.searchsorted(starts, lo) : np.searchsorted(starts, lo + len(data))] - lo
    edge[new[new > 0] - 1] = True
    end = np.flatnonzero(edge) + 1
    begin = np.concatenate([[0], end[:-1]])
    full = kind[begin] > 0
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[: len(data)], dtype=np.uint64)])
    begin, end = begin[full], end[full]
    hashes = (sums[end] - sums[begin]) * inverse[begin]
    return begin, hashes ^ (hashes >> np.uint64(29))


def ngrams(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte positions of n-grams and their buckets, window by window; tokens never span texts."""
    size = min(len(data), WINDOW)
    power, inverse = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    before, last = np.zeros(2, np.uint64), np.full(2, -1, np.int64)  # the two tokens before the window, and their texts
    for lo, hi in windows(data, KIND == 0):
        at, token = tokens(data[lo:hi], starts, lo, power, inverse)
        if not len(at):
            continue
        at = at + lo
        text = np.concatenate([last, np.searchsorted(starts, at, side="right") - 1])
        token = np.concatenate([before, token])
        before, last = token[-2:], text[-2:]
        same = lambda k: (token[2:] == token[2 - k : -k]) & (text[2:] == text[2 - k : -k])
        seen = np.where(same(1) | same(2), REPEATED, token[2:])
        yield at, (seen % np.uint64(BUCKETS)).astype(np.int32)
        pair = (seen * np.uint64(3) + token[1:-1] * np.uint64(0xA0761D6478BD642F)) ^ np.uint64(0x5BD1E995)
        joined = text[2:] == text[1:-1]
        yield at[joined], ((pair ^ (pair >> np.uint64(31))) % np.uint64(BUCKETS)).astype(np.int32)[joined]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        data, starts = text_bytes(texts)
        total = np.zeros((len(texts), 2))
        for at, bucket in ngrams(data, starts):
            add_by_text(total, starts, at, np.stack([self.weights[bucket], np.ones(len(bucket))], axis=1))
        return 1 / (1 + np.exp(-np.clip(total[:, 0] / np.maximum(total[:, 1], 1) + self.bias, -30, 30)))


def frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its buckets and the share of n-grams in each."""
    data, starts = text_bytes(texts)
    parts = list(ngrams(data, starts))
    at = np.concatenate([np.zeros(0, np.int64), *(a for a, _ in parts)])
    bucket = np.concatenate([np.zeros(0, np.int32), *(b for _, b in parts)])
    key = (np.searchsorted(starts, at, side="right") - 1) * BUCKETS + bucket
    found, count = np.unique(key, return_counts=True)
    bounds = np.searchsorted(found, np.arange(len(texts) + 1) * BUCKETS)
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield (found[a:b] % BUCKETS).astype(np.int32), (count[a:b] / max(count[a:b].sum(), 1)).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 4, alpha: float = 2.0,
          beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3, scale: float = 20.0, seed: int = 0) -> QualityModel:
    """Follow the regularised leader, one text at a time, with a learning rate of its own for each weight.

    `scale` multiplies the n-gram frequencies, which are small; it is folded into the weights at the end.
    Both classes weigh alike. Without labels of both classes, every score is their share (0.5 with none).
    """
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not labels else 4.0 * (2 * labels[0] - 1))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    weight = {c: len(labels) / (2 * labels.count(c)) for c in (0, 1)}
    rows = [(np.append(i, BUCKETS), np.append(v * scale, 1.0)) for i, v in examples]

    def leader(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in random.permutation(len(rows)).tolist():
            i, x = rows[k]
            w = leader(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * weight[labels[k]] * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = leader(slice(None))
    return QualityModel(w[:-1] * scale, float(w[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                  max_texts: int = 3000) -> QualityModel:
    """Train on a bounded sample: about `max_texts` labelled rows, half of each class where there are enough,
    picked by a hash of `key`. Rows without a key or a label of 0 or 1 teach nothing. Whole texts are read on
    the executors, which send n-gram frequencies.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1)).dropDuplicates(["key"])
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, max_texts / 2 / max(counts.get(1, 1), 1)).otherwise(max_texts / 2 / max(counts.get(0, 1), 1))
    picked = marked.withColumn("pick", F.xxhash64(F.col("key").cast("string"), F.lit("quality sample"))).where(
        F.pmod("pick", F.lit(1_000_000)) < share * 1_000_000)

    @F.arrow_udf("buckets array<int>, shares array<float>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = list(frequencies(texts))
        return pa.StructArray.from_arrays([pa.array([i for i, _ in rows], pa.list_(pa.int32())), pa.array([v for _, v in rows], pa.list_(pa.float32()))], ["buckets", "shares"])

    # The sample's bound makes it safe to broadcast, and only its texts leave the scan.
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
            .select("pick", "label", counted("text").alias("n")).toArrow().sort_by("pick"))
    n = rows["n"].combine_chunks() if rows.num_rows else None
    examples = [] if n is None else [(np.asarray(i.values), np.asarray(v.values)) for i, v in zip(n.field("buckets"), n.field("shares"), strict=True)]
    return train(examples, rows["label"].to_pylist())


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality. A null or empty text gets the model's prior score."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts))

    return scored(text)
