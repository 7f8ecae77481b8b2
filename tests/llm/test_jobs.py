"""The jobs over a folder of tables, against plain versions on tables with odd rows, and on empty tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from loanfeed.llm import jobs
from tests.conftest import data_dir
from tests.llm.test_spans import _personal, _secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}


def _digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


@pytest.mark.parametrize("job, find, kinds", [
    (jobs.document_personal_data, _personal, ("email", "ip", "card", "phone")), (jobs.document_secrets, _secrets, ("assign", "access", "hex"))])
def test_spans_of_fixed_formats(spark, texts, job, find, kinds):
    for r in job(spark, data_dir("odd")).collect():
        expected = find(texts[r["doc_id"]])
        counts = Counter(k for k, _, _ in expected)
        assert [r[f"n_{k}"] for k in kinds] == [counts[k] for k in kinds] and r["base_sha256"] == _digest(expected)
        assert {f"{k}:{a}:{b}" for k, a, b in expected} <= set(r["spans"].split(","))


def _measures(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(spark, texts):
    for r in jobs.document_quality_rules(spark, data_dir("odd")).collect():
        n, *_, repeated = expected = _measures(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n) and not (r["base_failed"] and r["kept"])


def test_models_are_judged_on_documents_held_out(spark, texts):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{data_dir('odd')}/labels.parquet").collect()}
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    for job, found, truth in ((jobs.document_languages, "lang_pred", langs), (jobs.document_quality, "predicted", labels)):
        rows = job(spark, data_dir("odd")).collect()
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in rows)
        judged = [r[found] == truth[r["doc_id"]] for r in rows if r["held_out"] and truth.get(r["doc_id"]) is not None and re.search("[^\\W\\d_]", texts[r["doc_id"]])]
        assert sum(judged) > 0.95 * len(judged)


def test_empty_tables_give_empty_results(spark, scratch):
    for name in ("documents", "labels", "conversations", "embeddings", "benchmark"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for name, job in vars(jobs).items():
        if name.startswith(("document", "formatted", "similar")):
            assert job(spark, scratch).count() == 0, name
