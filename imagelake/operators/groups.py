"""Groups of rows that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.session import cut_lineage


def _hung_on_least(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one (or on the node itself),
    then every node's smaller neighbours and the node on the smallest of these."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    larger = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    least = larger.groupBy("node").agg(F.min("other").alias("least"))
    smaller = larger.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return smaller.unionByName(least.withColumnRenamed("least", "other")).distinct()


def linked_groups(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, group, members)`` for every value in a pair of different values: the
    smallest value that a chain of pairs leads to, and the size of that group.

    Each step only moves links, so there are never more of them than pairs and nodes,
    and a node with very many links is reduced before the shuffle.  Links are written
    after each step; the steps end when nothing moves any more, which takes about as
    many as the logarithm of the longest chain.
    """
    links = (pairs.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
             .where("node > other").distinct().transform(cut_lineage))
    state, before = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first(), None
    while state != before:
        links, before = _hung_on_least(links).transform(cut_lineage), state
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
    sizes = links.groupBy(F.col("other").alias("group")).agg((F.count("*") + 1).alias("members"))
    return (links.withColumnRenamed("other", "group").join(sizes, "group").select("node", "group", "members")
            .unionByName(sizes.select(F.col("group").alias("node"), "group", "members")))
