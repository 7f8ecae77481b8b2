"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfeed.session import scratch_path


def connected_components(spark: SparkSession, links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label the nodes of undirected links (`a`, `b`) by component: columns `node` and `component`.

    The component is named by one of its nodes. Nodes without a link to another node are left out.

    Every round, each node picks the least node among itself and its neighbours, and all nodes that
    picked the same one become a single node. The first round orders nodes by value, which folds a
    star around its least node at once; later rounds order them by a fresh hash, so that about half
    of the remaining nodes go each time, whatever the shape of the graph: rounds grow with the
    logarithm of the longest chain, and all rounds together move a small multiple of the links.
    Picks are chained back together at the end.

    Each round's tables are written under the shared checkpoint folder and read back, which keeps
    plans and size estimates short and survives lost executors. `max_rounds` makes a test fail loudly
    instead of running on; without it the loop ends when no link is left.
    """
    base = scratch_path(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    links = links.select("a", "b").where("a != b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links-0")
    picks: list[DataFrame] = []
    while not links.isEmpty():
        k = len(picks)
        if max_rounds is not None and k >= max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")

        def ordered(node: str, k: int = k):
            return F.struct((F.xxhash64(F.col(node), F.lit(k)) if k else F.lit(0)).alias("order"), F.col(node).alias("node"))

        least = links.groupBy("a").agg(F.min(ordered("b")).alias("least"))
        picked = stored(least.select(F.col("a").alias("node"), F.least(ordered("a"), "least")["node"].alias("pick")), f"picks-{k}")
        left = picked.select(F.col("node").alias("a"), F.col("pick").alias("pick_a"))
        right = picked.select(F.col("node").alias("b"), F.col("pick").alias("pick_b"))
        joined = links.join(left, "a").join(right, "b").select(F.col("pick_a").alias("a"), F.col("pick_b").alias("b"))
        links = stored(joined.where("a != b").distinct(), f"links-{k + 1}")
        picks.append(picked)
    if not picks:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    components = picks[-1].withColumnRenamed("pick", "component")
    for picked in reversed(picks[:-1]):
        later = components.select(F.col("node").alias("pick"), F.col("component"))
        components = picked.join(later, "pick", "left").select("node", F.coalesce("component", "pick").alias("component"))
    return components
