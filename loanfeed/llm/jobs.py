"""One job for each operator over a folder of tables: `(spark, root)` to a DataFrame.

`root` holds `documents`, `labels`, `conversations`, `embeddings` and `benchmark` as Parquet. Jobs that learn keep every third document
out, by a checksum of its id, and mark those rows `held_out`, so that results can be judged on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanfeed.llm import (chat_format, fill_in_middle, language_id, lexicon_match, permutation_index, personal_data, quality_classifier,
                          quality_rules, ranked_search, secret_scan, sentencepiece_codec, simhash, source_mix)
from loanfeed.llm.text_arrays import use_small_batches


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 3 == 1


def _listed(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def _base(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the text of labelled ones."""
    docs = _table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, and all spans."""
    docs = _table(spark, root, "documents")
    kinds = personal_data.KINDS[:4]
    found = personal_data.personal_spans(docs.select("doc_id", "text"), personal_data.learn_spans(docs))
    return found.select("doc_id", *_counts(F.col("spans"), kinds), _base(F.col("spans"), kinds), _listed(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, and all spans."""
    kinds = secret_scan.KINDS[:3]
    found = _table(spark, root, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("spans"))
    return found.select("doc_id", *_counts(F.col("spans"), kinds), _base(F.col("spans"), kinds), _listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that a document is of good quality, learned from labelled ones."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality_classifier.learn_quality(docs, labels.where(~_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), quality_classifier.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = sentencepiece_codec.read_model(model_file)
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.withColumn("piece_ids", sentencepiece_codec.encode(F.col("text"), model))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          (sentencepiece_codec.decode(F.col("piece_ids"), model) == F.col("text")).alias("round_trip"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and the verdict of the threshold table."""
    measured = quality_rules.measure(_table(spark, root, "documents"))
    judged = measured.withColumn("base_failed", F.size(quality_rules.failed(quality_rules.BASE_RULES)) > 0).withColumn(
        "failed_rules", quality_rules.failed(quality_rules.RULES))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), F.array_join("failed_rules", ",").alias("failed_rules"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon fingerprint of every document, compared with an edited copy and with the next document."""
    return lexicon_match.edit_likeness(_table(spark, root, "documents"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 5, 2 and 1 takes."""
    return source_mix.mix(_table(spark, root, "documents"))


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Maximal conversations as training text."""
    return chat_format.format_chats(_table(spark, root, "conversations"))


def documents_for_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut at two line ends and rearranged for fill-in-the-middle training, by checksum."""
    cut = fill_in_middle.fill_in_middle(_table(spark, root, "documents"), plain_percent=0, spm_percent=50, seed=7)
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return permutation_index.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20)


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 50)
