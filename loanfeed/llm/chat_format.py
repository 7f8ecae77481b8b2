"""Chat logs as training text: logs that are the beginning of longer ones collapse before rendering.

Services often log a conversation anew after every turn. Each log's turns are hashed, and the running sum
of the hashes names every prefix of the log. A log whose whole is a prefix of a longer one adds nothing; an
anti-join of whole logs against prefixes leaves the maximal ones, and of equal logs the least id stays.
Only the texts of those are moved and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

CHUNK_TURNS = 256  # turns summed up together, so that a log of any length is spread over tasks


def _hash(seed: int) -> Column:
    """36 bits of a turn, so that over a hundred million turns add up within a long."""
    fields = [F.col("turn"), F.coalesce("role", F.lit("")), F.col("role").isNull(), F.coalesce("text", F.lit("")), F.col("text").isNull()]
    return F.shiftrightunsigned(F.xxhash64(*fields, F.lit(seed)), 28)


def prefixes(turns: DataFrame) -> DataFrame:
    """For every conversation and turn: `turns`, `a` and `b` name all up to that turn; `whole` marks the last.

    Expects `conv_id`, `turn`, `role` and `text`. Repeated rows count once; turns of one number count together.
    """
    hashed = turns.select("conv_id", "turn", _hash(1).alias("a"), _hash(2).alias("b")).distinct()
    each = hashed.groupBy("conv_id", "turn").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count(F.lit(1)).alias("turns")).withColumn(
        "chunk", F.floor(F.col("turn") / CHUNK_TURNS))
    sums = ("a", "b", "turns")
    chunks = each.groupBy("conv_id", "chunk").agg(*[F.sum(c).alias(f"{c}_before") for c in sums], F.max("turn").alias("last"))
    earlier = W.partitionBy("conv_id").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    chunks = chunks.select("conv_id", "chunk", F.max("last").over(W.partitionBy("conv_id")).alias("last"),
                           *[F.coalesce(F.sum(f"{c}_before").over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums])
    within = W.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(W.unboundedPreceding, 0)
    return each.join(chunks, ["conv_id", "chunk"]).select(
        "conv_id", (F.col("turn") == F.col("last")).alias("whole"), *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(c) for c in sums])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The `conv_id` of conversations that are no prefix of a longer one; of equal ones the least."""
    named = prefixes(turns)
    name = ["turns", "a", "b"]
    wholes = named.where("whole").groupBy(*name).agg(F.min("conv_id").alias("conv_id"))
    return wholes.join(named.where("NOT whole").select(*name).distinct(), name, "left_anti").select("conv_id")


def render(role: Column, text: Column) -> Column:
    """One turn as text. A null role is "unknown"; markers that occur in the text itself are broken up."""
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|start|>"), plain(F.coalesce(role, F.lit("unknown"))), F.lit("\n"), plain(F.coalesce(text, F.lit(""))), F.lit("<|end|>\n"))


def _crowded(turns: DataFrame, part: Column, part_turns: int) -> DataFrame:
    """Turn numbers in parts with many more turns than numbers, and into how many pieces each is to be cut."""
    each = turns.select("conv_id", "turn", _hash(1).alias("a")).distinct().groupBy("conv_id", "turn").agg(F.count(F.lit(1)).alias("n"))
    held = each.groupBy("conv_id", part.alias("part")).agg(F.sum("n").alias("held")).where(F.col("held") > 4 * part_turns)
    return each.withColumn("part", part).join(held, ["conv_id", "part"]).select("conv_id", "turn", F.ceil(F.col("n") / part_turns).alias("pieces"))


def format_chats(turns: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Render the maximal conversations: `conv_id`, `part`, `piece`, `n_turns` and `text`.

    A conversation is one row for every `part_turns` turn numbers, so nearly always one row; only very long
    logs have more parts, counted from 0. Turns come by number; those that share one come in the order of a checksum. A missing
    number counts as -1 and comes first. Where so many turns share their numbers that a part would not stay small, each number has
    rows of its own, in the order of `piece`, which is 0 everywhere else. Rows without a conversation id are left out.
    """
    read = turns.where("conv_id IS NOT NULL").select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text")
    kept = read.join(maximal_conversations(read), "conv_id", "left_semi")
    part = F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0))
    placed = kept.withColumn("place", F.shiftrightunsigned(F.xxhash64("role", "text"), 33)).join(_crowded(read, part, part_turns), ["conv_id", "turn"], "left")
    own = (F.col("turn") - part * part_turns + 2) * (1 << 32) + F.floor(F.col("place") * F.col("pieces") / (1 << 31))
    grouped = placed.groupBy("conv_id", part.alias("part"), F.coalesce(own, F.lit(0)).alias("piece")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "place", "role", "text"))).alias("turns"))
    return grouped.select("conv_id", "part", "piece", F.size("turns").alias("n_turns"),
                          F.array_join(F.transform("turns", lambda t: render(t["role"], t["text"])), "").alias("text"))
