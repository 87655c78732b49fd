"""Connected components of a large graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(node, other)``, root being the
    smallest node it can reach.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until only stars remain (about the logarithm of the
    number of links).  A round is saved, and its minima apart, so that a node
    with very many links is one that Spark can split over tasks.
    """
    edges = saved(_downward(links), "links")
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = saved(both.groupBy("node").agg(F.min("other").alias("low")), "lowest")
        larger = (both.join(lowest, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("node", "low").alias("other")))
        edges = saved(_downward(larger), "larger")
        lowest = saved(edges.groupBy("node").agg(F.min("other").alias("low")), "lowest")
        smaller = (edges.join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
                   .unionByName(lowest.select("node", F.col("low").alias("other"))))
        edges = saved(_downward(smaller), "smaller")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.select("node", F.col("other").alias("root")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node; loops go."""
    return (links.where(F.col("node") != F.col("other"))
            .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
            .distinct())


def _mark(edges: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and two sums of hashes."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 2**31),
                    F.sum(F.hash("other", "node").cast("long"))).first()
    return tuple(row)
