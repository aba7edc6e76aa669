"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for each node of the edges (a, b); root is the smallest node of its component.

    Alternates large and small stars: every node's larger neighbours, then its smaller ones, are tied to the smallest
    one it knows.  Paths shorten by half or better each time, and no node's neighbours are gathered anywhere.
    """
    edges = scratch.keep("edges-0", edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, turn = None, 0
    while (now := _state(edges)) != before:
        before, turn = now, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = both.join(least, "a").where("m < a").select("a", F.col("m").alias("b"))
        large = scratch.keep(f"large-{turn}", stars.union(kept).where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
        edges = scratch.keep(f"edges-{turn}", small.where("a != b").distinct())
        scratch.drop(f"large-{turn}", f"edges-{turn - 1}")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(
        edges.select("b", "b").distinct())
