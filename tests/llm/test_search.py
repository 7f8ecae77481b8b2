"""Infilling, nearest vectors and ranked search against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanfeed.llm import fill_in_middle, jobs, permutation_index, ranked_search
from tests.conftest import data_dir


def _infill(key, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilling_equals_a_loop_over_lines(spark, scratch):
    # Made-up texts: blank lines, carriage returns, half markers, signs of patterns, and more lines than a recursive match could take.
    texts = [None, "", "\n", "\n\n\n", "one", "a\nb", "a\r\nb c\n", "holds <S> already", "ends in <\n<S\nP>", "$1 \\2 {3}\n(x\n", "é😀\n" * 7, "line\n" * 200_000 + "end", "w" * 300_000]
    rows = list(enumerate(texts)) + [(100 + i, "p\nq\nr\ns") for i in range(60)] + [(3, "\n\n\n")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).write.parquet(f"{scratch}/documents.parquet")
    got = jobs.documents_for_infilling(spark, scratch).collect()
    assert Counter((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output_sha256"]) for r in got) == Counter(
        (key, *(x := _infill(key, text))[:4], _sha(x[4])) for key, text in rows)
    restored = {r["doc_id"]: r["restored_sha256"] for r in got}
    assert restored == {key: _sha(text or "") for key, text in rows}
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_infilling_keeps_some_texts_plain(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r["form"]: r["count"] for r in fill_in_middle.fill_in_middle(docs, plain_percent=30, spm_percent=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 500 < forms["plain"] < 700
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def _nearest(rows, count):
    """By brute force, for the vectors whose id is divisible by 20."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:count]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def _found(df):
    out = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        out[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return dict(out)


def _recall(got, expected):
    return np.mean([len({v for v, _ in got.get(q, [])} & {v for v, _ in e}) / len(e) for q, e in expected.items()])


def test_few_vectors_are_ranked_exactly(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up vectors: ties, copies, a zero, nulls, odd numbers, another length and very different norms.
    good = [(i, [float(i % 3), 1.0, float(i % 7)]) for i in range(1, 60)] + [(0, [1.0, 2.0, 3.0]), (60, [100.0, -5.0, 1.0]), (80, [0.1, 0.0, 0.0])]
    odd = [(100, None), (120, []), (140, [0.0, 0.0, 0.0]), (160, [1.0, None, 1.0]), (180, [nan, 1.0, 1.0]), (200, [1.0, inf, 1.0]), (220, [1.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(good + odd + good[:5], "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    queries = vectors.where("vec_id % 20 = 0")
    for shard in (4096, 16):
        assert _found(permutation_index.nearest_vectors(queries, vectors, 5, shard_vectors=shard, block_queries=2)) == _nearest(good, 5)
    assert permutation_index.nearest_vectors(queries, vectors.limit(0), 5).count() == 0
    assert permutation_index.nearest_vectors(queries.limit(0), vectors, 5).count() == 0
    alone = vectors.where("vec_id = 60")
    assert permutation_index.nearest_vectors(alone, alone, 5).count() == 0


def test_recall_among_many_vectors(spark):
    # Made-up vectors around ten centres, and one vector that a third of all rows repeat.
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(12_000, 32)) + 0.5 * rnd.normal(size=(10, 32))[rnd.integers(0, 10, 12_000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[5::3] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, expected = _found(permutation_index.nearest_vectors(df.where("vec_id % 20 = 0"), df, 20)), _nearest(rows, 20)
    assert got.keys() == expected.keys() and all(len(v) == 20 for v in got.values())
    assert _recall(got, expected) > 0.9


def test_recall_of_the_embeddings_job(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").collect()]
    assert _recall(_found(jobs.similar_embeddings(spark, data_dir("sf0.1"))), _nearest(rows, 20)) > 0.9


def _ranked(docs, items, count):
    pattern = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: pattern.findall((text or "").translate(lower))
    held = [(key, Counter(found)) for key, text in docs if key is not None and (found := split(text))]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        own, scored = set(split(text)), []
        for key, c in held:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            scored += [(-score, key)] if score else []
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:count], 1)]
    return sorted(rows)


def _rows(df):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_equals_brute_force(spark, folder):
    docs, items = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = _ranked([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 50)
    assert _rows(jobs.documents_for_benchmark(spark, data_dir(folder))) == expected


def test_ranking_in_small_segments_and_blocks(spark):
    # Made-up texts: no terms, words of other scripts, ties, repeated rows and a text longer than one part.
    texts = [None, "", "--- !", "Straße STRASSE straße", "ÀB àb", "日本語 日本語 x", "long " * 300_000, "x1 y2_z3", *["tie tie x1"] * 30, *[f"w{i % 7} w{i % 5} filler{i}" for i in range(300)]]
    docs = [*enumerate(texts), (None, "tie"), (8, "tie tie x1")]
    items = [(1, "tie X1"), (2, "w1 w2 w3 w4 w1"), (3, None), (4, "nowhere"), (5, "日本語 straße Long"), (6, "w0 w6 filler12 tie y2")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).repartition(3),
              spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash")))
    expected = _ranked(docs, items, 12)
    for settings in ({}, {"segment_docs": 20, "block_bytes": 20, "sample": 2}):
        assert _rows(ranked_search.rank_documents(*frames, 12, **settings)) == expected
    assert ranked_search.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert ranked_search.rank_documents(frames[0], frames[1].limit(0)).count() == 0
