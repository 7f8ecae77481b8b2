"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

The mix has a fixed number of blocks. They go, one by one, to the highest quotient target / (2 * blocks held + 1).
The parties are shards: a source is split by a seeded hash into shards of bounded size, each with its share of the
source's target, so a source that holds most of the corpus is spread over many tasks. A block is one word unless
told otherwise, so that no source is too small for one.

Within a shard, documents lie end to end in a seeded order, and the quota's blocks are taken from the start of that
line, beginning again after its end. A document is taken as often as blocks cover it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from loanfeed.functions.scan import Scan, running, with_ranges

WORD = "[^ \\t-\\r]+"
FEW_SOURCES = 100_000  # up to so many, targets are sent to every task; beyond, they are joined by shuffle


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weight(rank: Column, weights: tuple[float, ...] = (5, 2, 1)) -> Column:
    """Weights that repeat along the ranks 0, 1, 2 and so on."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, weight: Column, most_repeats: float = 3.0) -> DataFrame:
    """Add `target` to one row per source (`source`, `source_size`). All sizes are shared out by `weight`, an
    expression over `rank`, the source's place by code point with null last.

    No target exceeds `most_repeats` times its source's size; the rest is shared by weight among the others.
    With sources ordered by how soon they reach their limit, those before the cut are full, and the others
    share what is left. Both orders are scanned in ranges, so that any number of sources will do.
    """
    order = ["nameless", "name"]
    named = sources.select("source", "source_size", F.lit(0).alias("all"), F.col("source").isNull().alias("nameless"), F.coalesce("source", F.lit("")).alias("name"))
    ranked = running(with_ranges(named.withColumn("one", F.lit(1)), "all", order), "all", order, rank=Scan("one", before=True)).withColumn("weight", weight)
    limited = ranked.withColumn("limit", F.col("source_size") * most_repeats).select(
        "source", "source_size", "all", "rank", "weight", "limit", (F.col("limit") / F.col("weight")).alias("full_at"))
    order = ["full_at", "rank"]
    filled = running(with_ranges(limited, "all", order), "all", order, limits=Scan("limit", before=True), weights=Scan("weight", before=True))
    size, weights = limited.agg(F.sum("source_size"), F.sum("weight")).first()
    # The level only rises while sources are full; the first that is not sets the share of all after it.
    level = (F.lit(float(size or 0)) - F.col("limits")) / (F.lit(weights) - F.col("weights"))
    first = filled.withColumn("level", level).where("level * weight <= limit").agg(F.min(F.struct("full_at", "rank", "level"))).first()[0]
    target = F.col("limit") if first is None else F.least("limit", F.col("weight") * first["level"])
    return limited.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, key: list[str], blocks: int) -> DataFrame:
    """Hand out `blocks` to parties (`key`, `share`, `most`) by the highest quotients: adds `quota`, never above `most`.

    `share` is a party's target in blocks; the shares add up to about `blocks`. Rounding each share comes within half
    a block of its party's due, so only the few blocks by which the rounded shares miss the total are compared by quotient. Among
    n parties whose shares add up to t, a party gains or loses at most one block and a part n / (2 * t) of its share that way.
    """
    rounded = parties.withColumn("even", F.least(F.floor(F.col("share") + 0.5), F.col("most")).cast("long"))
    missing = blocks - (rounded.agg(F.sum("even")).first()[0] or 0)
    if not missing:
        return rounded.withColumnRenamed("even", "quota")
    n, shares = rounded.where("even < most" if missing > 0 else "even > 0").agg(F.count(F.lit(1)), F.sum("share")).first()
    near = F.floor(F.col("share") * (n / (shares or 1.0))).cast("long") + 2
    room = F.least(near, F.col("most") - F.col("even") if missing > 0 else F.col("even"))
    step = F.explode(F.sequence(F.lit(1).cast("long"), room))
    held = F.col("even") + F.col("step") if missing > 0 else F.col("even") - F.col("step") + 1
    quotient = F.col("share") / (2 * held - 1)
    compared = rounded.where(room > 0).withColumn("step", step).withColumn("quotient", quotient if missing > 0 else -quotient)
    changed = compared.orderBy(F.desc("quotient"), *key).limit(abs(missing)).groupBy(*key).agg(F.count(F.lit(1)).alias("changed"))
    moved = F.coalesce("changed", F.lit(0)) * (1 if missing > 0 else -1)
    return rounded.join(changed, key, "left").withColumn("quota", F.col("even") + moved).drop("even", "changed")


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weight: Column | None = None,
        most_repeats: int = 3, block_words: int = 1, shard_words: int = 2_000_000, seed: int = 0) -> DataFrame:
    """One row per document: `key`, `size`, `source_size`, `target` and `taken`, in words.

    Documents without words are never taken. A null source is a source of its own. Equal keys are told apart
    only by their size, which may change their order but not the amount taken of both.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")).checkpoint()
    # `source` may be null, so joins go by a key that is not.
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("none"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weight if weight is not None else rotating_weight(F.col("rank")), most_repeats)
    by_name = targets.select(named.alias("name"), "source_size", "target").checkpoint()
    total = by_name.agg(F.sum("target")).first()[0] or 0
    if by_name.count() <= FEW_SOURCES:
        by_name = F.broadcast(by_name)
    place = F.xxhash64(F.col("key").cast("string"), F.lit(seed))
    shard = F.pmod(F.xxhash64("place", F.lit("shard")), F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    dealt = sized.withColumn("name", named).join(by_name, "name").withColumn("place", place).withColumn("shard", shard)
    party = ["name", "shard"]
    shards = dealt.groupBy(*party).agg(F.sum("size").alias("length"), F.first("source_size").alias("of"), F.first("target").alias("due")).where("length > 0")
    shares = shards.select(*party, "length", (F.col("due") * F.col("length") / F.col("of") / block_words).alias("share"),
                           F.floor(F.col("length") * most_repeats / block_words).alias("most"))
    quotas = apportion(shares, party, round(total / block_words)).select(*party, "length", (F.col("quota") * block_words).alias("words"))
    line = W.partitionBy(*party).orderBy("place", "key", "size").rowsBetween(W.unboundedPreceding, 0)
    # Not by name alone, which would put a source in one task.
    placed = dealt.repartition(*party).withColumn("end", F.sum("size").over(line)).join(quotas, party, "left")
    passes = F.floor(F.col("words") / F.col("length"))
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - passes * F.col("length") - (F.col("end") - F.col("size"))))
    taken = F.coalesce(passes * F.col("size") + rest, F.lit(0)).cast("long")
    return placed.select(F.col("key").alias(key), "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("taken"))
