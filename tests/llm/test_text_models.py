"""Language and quality models on generated texts, judged on texts they never learned from."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanfeed.llm import language_id, quality_classifier
from loanfeed.llm.text_arrays import windows
from tests.conftest import data_dir

# Made-up languages: each builds words from its own syllables.
SYLLABLES = {"aa": "lo mi ra ten su".split(), "bb": "kra zof pli gürt west".split()}


def _text(lang, rnd, n=60):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(n))


def _rows(n, seed):
    rnd = random.Random(seed)
    return [(i, _text(lang := rnd.choice("ab") * 2, rnd), lang, "x") for i in range(n)]


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark):
    schema = "doc_id long, text string, lang string, accepted string"  # the last has the name of a result
    model = language_id.learn_languages(spark.createDataFrame([*_rows(200, 1), (-1, None, "aa", None), (-2, "lo", None, None)], schema))
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "12 :-)", None, None), (1003, "lomi " * 300_000, None, None)]
    docs = spark.createDataFrame([*_rows(200, 2), *odd], schema)
    got = {r["doc_id"]: r for r in docs.select("doc_id", "lang", language_id.identify(F.col("text"), model).alias("r")).collect()}
    assert np.mean([r["r"]["lang"] == r["lang"] for k, r in got.items() if k < 1000]) > 0.98
    assert all(0 <= r["r"]["score"] <= 1 for r in got.values())
    for k in (1000, 1001, 1002):
        assert tuple(got[k]["r"]) == ("und", 0.0, False)
    assert got[1003]["r"]["lang"] == "aa" and got[1003]["r"]["accepted"]


def test_language_evidence_does_not_depend_on_windows(monkeypatch):
    texts = pa.array([t for _, t, _, _ in _rows(30, 3)] + ["", None, "é" * 50])
    counted = [language_id.whole_and_part(t, 0.3, 0.5, 1 << 15) for t in texts.slice(0, 30).to_pylist()]
    model = language_id.train([x[i] for i in (0, 1) for x in counted], [x for _, _, x, _ in _rows(30, 3)])
    mean, count = model.evidence(texts)
    monkeypatch.setattr(language_id, "WINDOW", 37)
    small_mean, small_count = model.evidence(texts)
    assert (language_id.count_subwords(texts[0].as_py(), 1 << 15) == counted[0][0]).all()
    assert (count == small_count).all() and np.allclose(mean, small_mean, atol=1e-5)


def test_languages_left_out_of_training_are_rejected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("text rlike '[a-z]'")
    seen, new = docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 = 1")
    languages = [r["lang"] for r in docs.select("lang").distinct().collect()]
    assert len(languages) == 4
    for out in languages:
        model = language_id.learn_languages(seen.where(F.col("lang") != out))
        rejected = new.groupBy((F.col("lang") == out).alias("unknown")).agg(F.avg((~language_id.identify(F.col("text"), model)["accepted"]).cast("int")).alias("part"))
        part = {r["unknown"]: r["part"] for r in rejected.collect()}
        assert part[True] > 0.9 and part[False] < 0.02, (out, part)


def test_no_labelled_text_gives_no_language(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.learn_languages(empty)
    assert empty.select(language_id.identify(F.col("text"), model)).collect() == []
    assert model.languages == ["und"]


def _quality_rows(n, seed):
    """Good: running words. Bad: one word over and over, or words with signs hung on (made up for the test)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        good = rnd.random() < 0.6
        words = _text("aa", rnd).split()
        bad = " ".join([words[0]] * 50) if rnd.random() < 0.5 else " ".join(w + "$$$" for w in words)
        rows.append((i, " ".join(words) if good else bad, int(good)))
    return rows


def test_quality_is_learned_from_labels(spark):
    rows = _quality_rows(300, 5)
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q, 0) for k, _, q in rows if k < 200] + [(None, 1, 0), (3, None, 0), (999, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality_classifier.learn_quality(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_classifier.quality(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(got[k] >= 0.5) == bool(q) for k, _, q in rows if k >= 200]) > 0.97
    odd = model.score(pa.array([None, "", "\n \t", "lo " * 700_000]))
    assert odd[0] == odd[1] == odd[2] and ((odd >= 0) & (odd <= 1)).all()


def test_quality_without_labels_is_even(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = quality_classifier.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model.score(pa.array(["a b"])).tolist() == [0.5]


def test_ngram_shares_do_not_depend_on_windows(monkeypatch):
    texts = pa.array([t for _, t, _ in _quality_rows(20, 6)] + ["", None])
    whole = [(i.tolist(), v.tolist()) for i, v in quality_classifier.frequencies(texts)]
    monkeypatch.setattr(quality_classifier, "windows", lambda data, separators: windows(data, separators, 200))
    assert [(i.tolist(), v.tolist()) for i, v in quality_classifier.frequencies(texts)] == whole
