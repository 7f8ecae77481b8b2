"""SimHash fingerprints of texts, and groups of texts whose fingerprints differ in few bits.

Candidates come from covering locality-sensitive hashing. Each of the 64 bit positions has a non-zero
label of `max_bits + 1` bits; for every non-zero vector v of that length there is a table, keyed by
the fingerprint's bits whose label has an odd product with v. At most `max_bits` differing bits leave
some v that is orthogonal to all their labels, so such a pair shares its key in some table: no link is
ever missed, whatever the fingerprints are.

A shared key is only a hint. Links are confirmed without comparing pairs: two fingerprints differ in
at most r bits exactly if some value lies within r/2 (rounded up) bits of one and r/2 (rounded down)
of the other. Candidates are grouped by those values, each group holds a bounded number of
fingerprints, and one link to a centre keeps a group together. The work is linear in the number of
distinct fingerprints, however many of them are alike.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from loanfeed.functions.graph import connected_components

BITS = 64
BLOCK = 1 << 16  # shingles whose bits are counted together


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes. Without words it is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    spans = list(zip(starts, ends[size - 1 :].tolist(), strict=True))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(spans), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans[k : k + BLOCK]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a long: of A-Z in lower case, words between ASCII white space, and shingles of
    `shingle_words` words, repeats included. A shorter text is one shingle. Null reads as empty: 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashed(text)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(max_bits: int) -> list[int]:
    """The bits that each table looks at. Labels are dealt in turn, so all tables see about as many."""
    labels = range(1, 1 << (max_bits + 1))
    label = [labels[i % len(labels)] for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (label[i] & v).bit_count() % 2) for v in labels]


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect the fingerprints of column `fp` that differ in at most `max_bits` bits.

    Fingerprints further apart are never linked; ones within reach may be linked through others.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for k, m in enumerate(covering_masks(max_bits))])
    keyed = distinct.select("fp", F.explode(tables).alias("k")).select("fp", "k.*")
    # Of a shared key, the least and the greatest member differ.
    shared = keyed.groupBy("table", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("table", "key")
    candidates = keyed.join(shared, ["table", "key"], "left_semi").select("fp").distinct()
    near, far = max_bits // 2, -(-max_bits // 2)
    flips = [(_signed(reduce(int.__or__, (1 << i for i in bits), 0)), n) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    around = F.transform(F.array(*[F.lit(m) for m, _ in flips]), lambda m: F.col("fp").bitwiseXOR(m))
    met = (candidates.select("fp", F.posexplode(around).alias("n", "middle"))
           .groupBy("middle").agg(F.collect_list("fp").alias("fps"), F.min(F.when(F.col("n") < sum(n <= near for _, n in flips), F.col("fp"))).alias("a"))
           .where("a IS NOT NULL AND size(fps) > 1"))
    return met.select("a", F.explode("fps").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: `key`, `fingerprint` (long) and `component_id`, the least key that can be
    reached over links of at most `max_bits` differing bits, its own included.

    Texts without words have fingerprint 0 and are linked like others. Rows with a null key are left out;
    rows that repeat a key are all returned.
    """
    spark = docs.sparkSession
    prints = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), fingerprint(F.col(text), shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    members = connected_components(spark, similar_fingerprints(distinct.select("fp"), max_bits))
    labelled = distinct.join(members.select(F.col("node").alias("fp"), "component"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(least, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")
