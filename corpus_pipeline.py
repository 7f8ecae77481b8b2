"""From raw documents to token ids: language, near-duplicates, personal data, source mix, pieces.

Each stage takes `(spark, docs, root)` and reads what the stage before it wrote. All but the last return the
columns of `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`, the number of code points of `text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loanfeed.llm import language_id, personal_data, sentencepiece_codec, simhash, source_mix
from loanfeed.llm.text_arrays import use_small_batches
from loanfeed.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language the model rejects, those without a letter included; `lang` stays as it was.

    If no document has a language label there is nothing to learn from, and those with a letter stay.
    """
    use_small_batches(spark)
    model = language_id.learn_languages(docs)
    return docs.where(language_id.identify(F.col("text"), model)["accepted"]).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each group whose fingerprints are linked.

    Of rows that repeat that id, the one with the least text stays; a document without an id can't be told from others and stays.
    """
    use_small_batches(spark)
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle_words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("text", "source", "lang"))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_nth", nth).where("_nth = 1").drop("_nth")
    return kept.unionByName(docs.where("doc_id IS NULL")).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = personal_data.personal_spans(docs.select(*COLUMNS), personal_data.learn_spans(docs), into="_spans")
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their target weights.

    A document has a row for every pass over its source that takes half of its words or more. Documents
    without words are in no mix. One without an id goes by its content instead.
    """
    content = F.concat(F.lit("="), F.xxhash64("text", "source", "lang").cast("string"))
    keyed = docs.select(*COLUMNS).withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), content))
    mixed = source_mix.mix(keyed, key="_key")
    copies = mixed.groupBy("_key").agg(F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("_copies")).where("_copies > 0")
    return keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of each row: `doc_id`, `source`, `n_pieces` and `piece_ids`."""
    use_small_batches(spark)
    ids = sentencepiece_codec.encode(F.col("text"), sentencepiece_codec.read_model())
    return docs.select("doc_id", "source", ids.alias("piece_ids")).select("doc_id", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `documents`, each written under the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
