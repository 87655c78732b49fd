"""Checks of the embedding table against the index contract.

The contract: a present, unique key; a non-null float vector of the declared
dimension; no null, NaN or infinite element.  Per-key reductions use
aggregates (partial aggregation before the shuffle), never windows over a key.
Marking the rows joins them with the repeated keys; where those are too many to
broadcast, all rows of one key meet in one task, without their vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.functions.vectors import DEFAULT_DIM, has_bad_element, is_valid_vector

STATUS_ORDER = ("null_key", "duplicate_key", "null_vector", "bad_dimension", "bad_element", "ok")


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null keys form one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__key_rows"))


def validate_embeddings(df: DataFrame, key: str = "file_path", column: str = "clip_embeddings",
                        dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ``status``: the first of null_key, duplicate_key (key on several rows,
    every such row), null_vector, bad_dimension, bad_element, else ok."""
    counts = key_multiplicity(df.where(F.col(key).isNotNull()), key)
    v = F.col(column)
    # Judged before the join, so that vectors nobody selects do not travel through it.
    vector_status = (F.when(v.isNull(), "null_vector")
                     .when(F.size(v) != dim, "bad_dimension")
                     .when(has_bad_element(v), "bad_element")
                     .otherwise("ok"))
    status = (F.when(F.col(key).isNull(), "null_key")
              .when(F.col("__key_rows") > 1, "duplicate_key")
              .otherwise(F.col("__vector_status")))
    return (df.withColumn("__vector_status", vector_status)
            .join(counts.where("__key_rows > 1"), key, "left")
            .withColumn("status", status).drop("__key_rows", "__vector_status"))


def latest_valid_entries(df: DataFrame, key: str = "file_path", column: str = "clip_embeddings",
                         order: str = "id", dim: int = DEFAULT_DIM,
                         keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per non-null key: its valid row with the largest ``order`` value.
    Keys without a valid row are left out."""
    valid = df.where(F.col(key).isNotNull() & is_valid_vector(column, dim))
    fields = list(dict.fromkeys([order, column, *keep]))
    best = F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(order))
    return valid.groupBy(key).agg(best.alias("__b")).select(
        key, *[F.col(f"__b.{c}").alias(c) for c in fields])


def quarantine_reasons(df: DataFrame, key: str = "file_path", column: str = "clip_embeddings",
                       order: str = "id", dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ``reason`` (null for the clean row): null_key, null_vector,
    bad_dimension, bad_element, or duplicate_key for every valid row of a key
    other than the one with the largest ``order``."""
    v = F.col(column)
    fault = (F.when(F.col(key).isNull(), "null_key")
             .when(v.isNull(), "null_vector")
             .when(F.size(v) != dim, "bad_dimension")
             .when(has_bad_element(v), "bad_element"))
    staged = df.withColumn("__fault", fault)
    winners = (staged.where(F.col("__fault").isNull()).groupBy(key)
               .agg(F.max(order).alias("__win")))
    joined = staged.join(winners, key, "left")
    reason = F.coalesce(F.col("__fault"),
                        F.when(F.col(order) != F.col("__win"), F.lit("duplicate_key")))
    return joined.withColumn("reason", reason).drop("__fault", "__win")


def split_clean(df: DataFrame, key: str = "file_path", column: str = "clip_embeddings",
                order: str = "id", dim: int = DEFAULT_DIM) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): one valid row per key, the one with the largest
    ``order``; every other row goes to quarantine with its reason.  Together
    they hold the input exactly as a multiset (exact copies of the winning row
    are quarantined as duplicate_key)."""
    marked = quarantine_reasons(df, key, column, order, dim)
    ok = marked.where(F.col("reason").isNull())
    # Copies of the winning row share (key, order): keep one, quarantine the rest.
    copies = ok.groupBy(key, order).agg(F.first(column).alias(column),
                                        F.count(F.lit(1)).alias("__n"))
    clean = copies.select(key, column, order)
    extra = (copies.where(F.col("__n") > 1)
             .withColumn("__rep", F.explode(F.sequence(F.lit(2), F.col("__n"))))
             .select(key, column, order, F.lit("duplicate_key").alias("reason")))
    quarantined = marked.where(F.col("reason").isNotNull()).select(
        key, column, order, "reason").unionByName(extra)
    return clean.select(*[c for c in df.columns]), quarantined
