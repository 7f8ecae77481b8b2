"""The best documents for each of many queries by weighted terms, with documents passed over that can't be among them.

A document's score is the sum, over a query's terms, of each term's impact in it. In every task, documents are
gathered into segments with posting lists. For each term a segment keeps the greatest impact, and for pairs of
terms that queries hold, the greatest joint impact over the documents in both lists. Terms that hardly ever
meet in a document thus have a bound well below the sum of their own maxima.

A query's bounds are added up from the least; as long as they stay below the score that its last place already
has, documents with no other terms need no look. The rest are scored term by term, and dropped once the
remaining bounds can't lift them to that score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BETWEEN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PART = 1 << 20  # bytes of a text looked at together
POSTINGS = "doc_id long, length long, terms array<int>, counts array<int>"
FOUND = "item_id long, doc_id long, score long"


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, part by part: runs of letters, digits and anything beyond ASCII, with A-Z in lower case."""
    data, lo = (text or "").encode(errors="replace"), 0
    while lo < len(data):
        cut = BETWEEN.search(data, lo + PART)
        hi = cut.end() if cut else len(data)
        yield TERM.findall(data[lo:hi].lower())
        lo = hi


def post(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """For each document with a term: how many it has, and the places and counts of those in `places`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                length, found = 0, Counter()
                for part in terms(text.as_py()):
                    length += len(part)
                    found.update(filter(places.__contains__, part))
                if length:
                    rows.append((key, length, [places[t] for t in found], list(found.values())))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(read, POSTINGS)


class Segment:
    """Posting lists of some documents, with the greatest impact of each term and of each pair of terms."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, texts: int, words: int, pairs: list[tuple[int, int]]):
        self.ids, length = batch["doc_id"].to_numpy(), batch["length"].to_numpy()
        doc = np.repeat(np.arange(len(self.ids)), np.diff(batch["terms"].offsets.to_numpy()))
        term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
        norm = 50 + (50 * length * texts) // words
        impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[doc]))
        order = np.argsort(term, kind="stable")
        self.docs, self.impacts = doc[order], impact[order]
        self.lists = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.scores = np.zeros(len(self.ids), np.int64)
        self.bounds = {pair: self._joint(*pair) for pair in pairs}

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.lists[term], self.lists[term + 1])
        return self.docs[part], self.impacts[part]

    def _joint(self, one: int, other: int) -> int:
        """The most that two terms add to any document: together where they meet, else the greater alone."""
        (docs, impacts), (there, more) = self.list(one), self.list(other)
        if one == other:
            return impacts.max(initial=0)
        self.scores[docs] = impacts
        joint = self.scores[there] + more
        self.scores[docs] = 0
        return max(impacts.max(initial=0), joint.max(initial=0))

    def search(self, pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents, and their scores, that reach `least` for a query given as pairs of terms."""
        pairs = sorted(pairs, key=self.bounds.__getitem__)
        rest = np.concatenate([[0], np.cumsum([self.bounds[p] for p in pairs])])  # what the pairs before one can add at most
        skipped = int(np.searchsorted(rest, least)) - 1  # documents with terms of so many first pairs only stay below
        touched = [np.zeros(0, np.int64)]
        for pair in pairs[skipped:]:
            for term in dict.fromkeys(pair):
                docs, impacts = self.list(term)
                self.scores[docs] += impacts
                touched.append(docs)
        docs = np.concatenate(touched)
        docs = np.unique(docs[self.scores[docs] + rest[skipped] >= least])
        scores = self.scores[docs]
        for seen in touched:
            self.scores[seen] = 0
        for at in range(skipped - 1, -1, -1):
            for term in dict.fromkeys(pairs[at]):
                there, impacts = self.list(term)
                if len(there) and len(docs):
                    place = np.minimum(np.searchsorted(there, docs), len(there) - 1)
                    scores = scores + np.where(there[place] == docs, impacts[place], 0)
            kept = scores + rest[at] >= least
            docs, scores = docs[kept], scores[kept]
        return self.ids[docs], scores


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _search(postings: DataFrame, queries: dict[int, list[tuple[int, int]]], weights: np.ndarray, texts: int, words: int, count: int,
            least: dict[int, int], segment_docs: int) -> DataFrame:
    """The best documents of each partition for each query that score `least` or more: at most `count`."""
    pairs = sorted({p for q in queries.values() for p in q})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}

        def look(waiting: list[pa.RecordBatch]) -> None:
            segment = Segment(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], weights, texts, words, pairs)
            for query, own in queries.items():
                ids, scores = best[query]
                needed = max(1, least.get(query, 1), int(scores[-1]) if len(scores) == count else 1)
                found = segment.search(own, needed)
                if len(found[0]):
                    best[query] = _best(np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]]), count)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting += [batch] if len(batch) else []
            if sum(map(len, waiting)) >= segment_docs:
                look(waiting)
                waiting = []
        if waiting:
            look(waiting)
        columns = [np.repeat(np.array(list(best), np.int64), [len(ids) for ids, _ in best.values()]), *(np.concatenate(x) for x in zip(*best.values(), strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return postings.mapInArrow(search, FOUND)


def _search_block(docs: DataFrame, items: dict[int, list[bytes]], count: int, segment_docs: int, sample: int) -> DataFrame:
    places = {t: i for i, t in enumerate(sorted({t for own in items.values() for t in own}))}
    postings = post(docs, places).checkpoint()
    texts, words = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    if not places or not texts:
        return docs.sparkSession.createDataFrame([], FOUND)
    held = np.zeros(len(places), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()])
    queries = {}
    for item, own in items.items():
        # Rare terms seldom meet, so pairing terms by frequency gives the tightest bounds.
        ranked = sorted((places[t] for t in own), key=lambda t: (held[t], t))
        queries[item] = list(zip(ranked[::2], ranked[1::2] + ranked[-1:], strict=False))
    look = lambda rows, least: _search(rows, queries, weights, texts, words, count, least, segment_docs)
    # The score of the last place among some documents is a bound for all of them, known before the search begins.
    some = look(postings.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample)) == 0), {})
    placed = some.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"))))
    return look(postings, {r["item_id"]: r["score"] for r in placed.where(F.col("rank") == count).collect()})


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50, segment_docs: int = 16_384, block_bytes: int = 4_000_000, sample: int = 16) -> DataFrame:
    """The `count` best documents with a score above 0 for each item: `item_id`, `rank`, `doc_id`, `score`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; ids are integers. Equal scores rank by rising `doc_id`. A null
    text has no terms. Rows without an id take no part. Rows that repeat a `doc_id` are documents of their own; the texts of rows
    that repeat an `item_id` count as one. Items are searched in blocks of about `block_bytes` of text, each in one pass over
    the documents; only an item's own terms are bound to fit in memory.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = max(1, ceil(size / block_bytes)), None
    for block in range(blocks):
        own: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(row["item_id"], set()).update(t for part in terms(row["text"]) for t in part)
        some = _search_block(texts, {item: sorted(t) for item, t in sorted(own.items())}, count, segment_docs, sample)
        found = some if found is None else found.unionByName(some)
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
