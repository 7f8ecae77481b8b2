"""The corpus pipeline on the smallest tables, and on documents with odd rows."""

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_keeps_the_columns_and_does_its_part(spark, scratch):
    root = data_dir("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs
        assert name == "pieces" or set(docs.columns) == set(corpus_pipeline.COLUMNS)
    languages, single = seen["language_id"], seen["near_duplicates"]
    assert languages.count() > 950 and languages.where("text IS NULL").count() == 0
    assert single.groupBy("text").count().where("count > 1").count() == 0
    assert seen["personal_data"].count() == single.count()
    assert seen["personal_data"].where("text rlike '@[a-z0-9]+[.]example' OR n_chars != length(text)").count() == 0
    assert seen["pieces"].count() == seen["source_mix"].count() and seen["pieces"].where("n_pieces = 0").count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, _copies int, _spans int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_one_row_for_each_id_and_documents_without_one(spark):
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(40))
    rows = [(1, text(1)), (1, text(2)), (1, text(2)), (2, text(3)), (None, text(4)), (None, text(5))]
    docs = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, text(4)), (0, text(5)), (1, text(1)), (2, text(3))]
    assert corpus_pipeline.mix_sources(spark, kept, "").select("text").distinct().count() == 4
