"""Document fingerprints after I-Match: hashes of the terms that lie in a band of document frequency.

Very common terms say nothing about a text, very rare ones change with every edit. The terms between
are the lexicon. It is split at random into subsets; a text's distinct terms from one subset, sorted and
hashed, are one part of its fingerprint. An edit changes the parts whose terms it touches, so the share
of equal parts tells how alike two texts are.

The lower end of the band is a small share of all texts, so that languages and subjects which few texts share have their
words in the lexicon too. A text of n distinct terms can support only so many terms of a given share, so that at most
(mean n) / `least_share` qualify, however large the corpus is. Texts are held against a table with a bit for each of
them by hash; now and then a term outside the band has the bit of another and counts as well, in every text alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from loanfeed.llm.spans import let

PARTS = 64
BITS = 1 << 21
NOTHING = 42  # the hash of an empty list, which is the hash's seed


def terms(text: Column, seed: int = 0) -> Column:
    """Distinct hashed words of a text: runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w, F.lit(seed))))


def _bit(term: Column) -> Column:
    return F.pmod(F.shiftright(term, 8), F.lit(BITS)).cast("int")


def lexicon(docs: DataFrame, text: str = "text", least_share: float = 0.0005, most_share: float = 0.1, seed: int = 0) -> list[int]:
    """The bits of terms that occur in at least `least_share` and at most `most_share` of all texts, and in two at least: 64 in each number."""
    n = docs.count()
    found = docs.select(F.explode(terms(F.col(text), seed)).alias("term")).groupBy("term").count()
    kept = found.where((F.col("count") >= max(2.0, least_share * n)) & (F.col("count") <= max(2.0, most_share * n))).select(_bit(F.col("term")).alias("bit"))
    words = kept.groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
    table = [0] * (BITS // 64)
    for row in words.collect():
        table[row["place"]] = row["bits"]
    return table


def fingerprint(text: Column, lexicon: list[int], seed: int = 0) -> Column:
    """`PARTS` hashes for a text column. A text without any term of the lexicon has `NOTHING` in all."""
    table = F.split(F.lit(",".join(map(str, lexicon))), ",").cast("array<bigint>")
    known = F.filter(terms(text, seed), lambda t: F.getbit(F.get(table, F.shiftright(_bit(t), 6)), _bit(t) % 64) == 1)

    def parts(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.xxhash64(F.filter(own, lambda t: F.pmod(t, F.lit(PARTS)) == part)))

    return let(F.array_sort(known), parts)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts among those that are not empty in both fingerprints; 1 if all are."""
    used = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != NOTHING) | (p["b"] != NOTHING))
    same = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
    return F.when(F.size(used) == 0, 1.0).otherwise(same / F.greatest(F.size(used), F.lit(1)))


def as_text(parts: Column) -> Column:
    """Four hexadecimal digits for each part."""
    return F.array_join(F.transform(parts, lambda h: F.lpad(F.lower(F.hex(F.pmod(h, F.lit(65536)))), 4, "0")), "")


def followers(keys: DataFrame) -> DataFrame:
    """For each distinct `key`, the key above it (`above`) and that one's `n_chars`; above the greatest comes the least.

    Keys are dealt to partitions by range and looked at side by side within each; what crosses a border
    needs only the least key of each partition.
    """
    ranged = keys.groupBy("key").agg(F.max("n_chars").alias("n_chars")).repartitionByRange("key").withColumn("part", F.spark_partition_id()).checkpoint()
    pair = F.struct(F.col("key").alias("above"), "n_chars")
    firsts = ranged.groupBy("part").agg(F.min(pair).alias("first"))
    ends = firsts.select("part", F.coalesce(F.lead("first").over(W.orderBy("part")), F.min("first").over(W.partitionBy())).alias("beyond"))
    inner = ranged.withColumn("up", F.lead(pair).over(W.partitionBy("part").orderBy("key")))
    return inner.join(ends, "part").select("key", F.coalesce("up", "beyond").alias("up")).select("key", "up.*")


def edit_likeness(docs: DataFrame, text: str = "text", key: str = "doc_id", least_share: float = 0.0005, most_share: float = 0.1) -> DataFrame:
    """How well fingerprints survive an edit, for every document.

    The edit replaces the last half of a text by the beginning of the next document's, in descending order
    of `key`; the last is followed by the first. Returns `key`, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, `near_edited` and `near_next` (likeness to the edited text and to the next one).

    A null text is empty. Rows with a null key are left out. Rows that repeat a key are all returned; as a
    next document, one of them stands for all.
    """
    read = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = lexicon(read, "text", least_share, most_share)
    above = followers(read.select("key", F.length("text").alias("n_chars")))
    # Both sides of the join below read this one shuffle, so they take the same columns from it.
    base = read.withColumn("parts", fingerprint(F.col("text"), known)).repartition("key")
    one = F.row_number().over(W.partitionBy("key").orderBy(F.xxhash64("text")))
    follows = base.withColumn("copy", one).where("copy = 1").join(above, "key").select(
        F.col("above").alias("key"), F.expr("substring(text, 1, n_chars div 2)").alias("start"), F.col("parts").alias("next_parts"))
    joined = base.join(follows, "key").withColumn("n_chars", F.length("text").cast("long"))
    edited = joined.withColumn("edited", F.expr("concat(substring(text, 1, n_chars - n_chars div 2), substring(start, 1, n_chars div 2))"))
    marked = edited.withColumn("edited_parts", fingerprint(F.col("edited"), known))
    return marked.select(
        F.col("key").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"), likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"))
