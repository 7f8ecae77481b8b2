"""Nearest vectors by largest inner product, from the order in which vectors see a set of pivots.

Vectors that lie close together have the same pivots near them, in much the same order. Each vector is known by
its nearest pivots in order, and is posted, with the pivot's place in that order, in the file of each of them. A
query opens the files of its own nearest pivots and adds up the footrule distance between the two orders; the
vectors that are least far by footrule are ranked anew by their true inner product.

Vectors are dealt to shards of bounded size, each with files of its own, and queries to blocks; a task holds one
shard and one block, so nothing grows with the tables but the number of tasks. The pivots are a bounded sample.
"""

from __future__ import annotations

from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

FOUND = "query_id long, vec_id long, score double"


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with an id whose vector has finite components only, not all zero."""
    read = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(F.coalesce(x, F.lit(inf))) < inf))
    return read.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order and their vectors; of rows that repeat an id, the one with the least vector."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[order], vectors[order]


class Shard:
    """The pivot files of some vectors. Copies of a vector are posted once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, nearest: int, longest: float):
        self.vectors, copies = np.unique(vectors, axis=0, return_inverse=True)
        self.ids = ids[np.argsort(copies, kind="stable")]  # those of one vector side by side, the least first
        self.ids_from = np.concatenate([[0], np.cumsum(np.bincount(copies, minlength=len(self.vectors)))])
        self.pivots, self.nearest = pivots, min(nearest, len(pivots))
        # One more component makes all vectors equally long, so that near in angle means a large inner product.
        rest = lambda x: np.sqrt(np.maximum(0, longest - (x * x).sum(axis=1)))
        order = self._order(self.vectors @ pivots.T + np.outer(rest(self.vectors), rest(pivots)))
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.files = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
        self.members, place = np.divmod(by_pivot, self.nearest)
        self.closeness = self.nearest - place

    def _order(self, near: np.ndarray) -> np.ndarray:
        return np.argsort(-near, axis=1, kind="stable")[:, : self.nearest]

    def search(self, queries: np.ndarray, share: float) -> list[np.ndarray]:
        """For each query the vectors to look at closely: the share that is nearest by footrule, ties included."""
        least = max(0, len(self.vectors) - ceil(share * len(self.vectors)))
        found = []
        for order in self._order(queries @ self.pivots.T):
            files = [slice(self.files[p], self.files[p + 1]) for p in order]
            # A pivot missing from one order counts as standing behind its end. The footrule distance then is a constant
            # less twice the sum, over the pivots in both orders, of the lesser closeness.
            common = np.concatenate([np.minimum(self.closeness[f], self.nearest - i) for i, f in enumerate(files)])
            alike = np.bincount(np.concatenate([self.members[f] for f in files]), common, len(self.vectors))
            found.append(np.flatnonzero(alike >= np.partition(alike, least)[least]) if least < len(alike) else np.arange(0))
        return found

    def best(self, own: int, query: np.ndarray, near: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the `count` best of some vectors but the query's own, ties to the lesser id."""
        scores = (self.vectors[near] * query).sum(axis=1)
        top = np.argsort(-scores, kind="stable")
        top = top[scores[top] >= scores[top[min(count, len(top) - 1)]]]  # one more than asked for may be the query itself
        held = [self.ids[self.ids_from[v] : self.ids_from[v + 1]][: count + 1] for v in near[top]]
        ids, scores = np.concatenate(held), np.repeat(scores[top], [len(x) for x in held])
        ids, scores = ids[ids != own], scores[ids != own]
        order = np.lexsort((ids, -scores))[:count]
        return ids[order], scores[order]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding", pivots: int = 256,
                    nearest_pivots: int = 64, closer_look: float = 0.05, looks_for_each: int = 40, shard_vectors: int = 4096, block_queries: int = 4096,
                    seed: int = 0) -> DataFrame:
    """The `count` vectors with the largest inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Ids are integers. A query's own id is no candidate. Ties go to the lesser id. The true inner product is taken of a share
    `closer_look` of all vectors, and of `looks_for_each` more for every one asked for; so small tables are searched whole.
    Vectors that are null, zero, hold null or non-finite components, or differ in length from most others take no part, nor do
    rows without an id. Of rows that repeat an id one counts, that with the least vector. Queries without any candidate have no row.
    """
    spark, base = vectors.sparkSession, _usable(vectors, key, vector)
    measured = base.groupBy(F.size("vector").alias("length")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("longest"))
    most = measured.orderBy(F.desc("rows"), "length").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, asked = (x.where(F.size("vector") == most["length"]) for x in (base, _usable(queries, key, vector)))
    sample = base.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(4 * pivots).collect()
    chosen = np.unique(np.array([r["vector"] for r in sample]), axis=0)
    chosen = np.random.default_rng(seed).permutation(chosen)[:pivots]
    share = min(1.0, closer_look + looks_for_each * count / most["rows"])
    longest, shards, blocks = most["longest"], ceil(most["rows"] / shard_vectors), max(1, ceil(asked.count() / block_queries))

    def search(asked: pa.Table, members: pa.Table) -> pa.Table:
        own, found = np.zeros(0, np.int64), []
        if len(asked) and len(members):
            own, wanted = _rows(asked)
            shard = Shard(*_rows(members), chosen, nearest_pivots, longest)
            found = [shard.best(*one, count) for one in zip(own, wanted, shard.search(wanted, share), strict=True)]
        ids, scores = [np.zeros(0, np.int64), *(x for x, _ in found)], [np.zeros(0), *(x for _, x in found)]
        return pa.table({"query_id": np.repeat(own, np.array([len(x) for x in ids[1:]], int)), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    members = base.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", deal(blocks)).withColumn("shard", every(shards))
    found = asked.groupBy("shard", "block").cogroup(members.groupBy("shard", "block")).applyInArrow(search, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
