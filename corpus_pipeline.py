"""From raw documents to a training mix: drop bad, repeated and leaked texts, then
choose documents to the target weights of their sources.

``STAGES`` are functions of ``(spark, docs, tables_dir)``.  All but the last return
the columns of ``docs``; each works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.decontamination import find_leaks
from imagelake.llm.jobs import MOST_EPOCHS, TARGETS, domain
from imagelake.llm.mixing import mix
from imagelake.llm.quality import quality_scores
from imagelake.llm.recipes import exact_duplicates
from imagelake.llm.simhash import near_duplicates
from imagelake.llm.texts import held_out, saved
from imagelake.sources.tables import read_parquet


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``dropped``.  Rows without an
    id stay: nothing can be said about them."""
    dropped = saved(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality_scores(docs, read_parquet(spark, tables_dir, "labels"), ~held_out("doc_id"))
    return _without(docs, scores.where("predicted = 0"))


def exactly_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def not_nearly_alike(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by their SimHash fingerprints, the one with the smallest id."""
    return _without(docs, near_duplicates(docs, shingle=3, distance=2).where("doc_id != component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read_parquet(spark, tables_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents chosen to the target weights, with the ``epoch`` of each choice."""
    return mix(docs, [domain(), "lang", "source"], TARGETS, epochs=MOST_EPOCHS)


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", exactly_once),
    ("near-duplicate removal", not_nearly_alike),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each saved before the next."""
    docs = read_parquet(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
