"""Counts that audit scans, embedding tables and model runs.

Every report is a single aggregate plan (partial then final aggregation), not a
series of actions whose results are stitched together on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.models.base import ImageModel
from imagelake.operators.inference import apply_model


def key_counts(df: DataFrame, key: str, prefix: str = "") -> DataFrame:
    """One row: ``total_rows``, ``unique_keys`` (a null key counted once as a
    value), ``repeated_keys`` and ``repeated_rows``.  Empty input gives zeros."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(prefix + "total_rows"),
        F.count(F.lit(1)).cast("bigint").alias(prefix + "unique_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias(prefix + "repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
        .alias(prefix + "repeated_rows"))


def reconcile(before: DataFrame, after: DataFrame, before_key: str = "path",
              after_key: str = "file_path") -> DataFrame:
    """Row and distinct-key counts before and after a step, in one row.

    Both sides' keys are tagged and unioned, counted per (side, key) and then
    summed per side: one shuffle, one plan, no driver-side stitching."""
    u = (before.select(F.lit(0).alias("side"), F.col(before_key).cast("string").alias("k"))
         .unionByName(after.select(F.lit(1).alias("side"), F.col(after_key).cast("string").alias("k"))))
    per_key = u.groupBy("side", "k").agg(F.count(F.lit(1)).alias("n"))
    b, a = F.col("side") == 0, F.col("side") == 1
    return per_key.agg(
        F.coalesce(F.sum(F.when(b, F.col("n"))), F.lit(0)).cast("bigint").alias("total_rows_before"),
        F.count_if(b).cast("bigint").alias("unique_rows_before"),
        F.coalesce(F.sum(F.when(a, F.col("n"))), F.lit(0)).cast("bigint").alias("total_rows_after"),
        F.count_if(a).cast("bigint").alias("unique_rows_after"))


def embedding_metrics(df: DataFrame, column: str = "clip_embeddings") -> DataFrame:
    """``num_inputs``, least and greatest embedding length (0 for a null
    vector) and ``num_failed`` over all rows."""
    length = F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.size(column))
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_inputs"),
        F.min(length).cast("int").alias("min_embedding_length"),
        F.max(length).cast("int").alias("max_embedding_length"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("num_failed"))


def mask_metrics(df: DataFrame, column: str = "masks") -> DataFrame:
    """``num_inputs``, ``num_successful_masks`` and ``num_failed_masks``,
    counted per image (an image with masks is one success)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_inputs"),
        F.count_if(F.col(column).isNotNull()).cast("bigint").alias("num_successful_masks"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("num_failed_masks"))


def profile_model(df: DataFrame, model: ImageModel, run_name: str, tags: dict[str, str],
                  kind: str = "embedding", column: str = "content") -> DataFrame:
    """Run ``model`` over every row and return one tagged run row.

    The model loads before timing starts (once per worker), and each row's
    seconds cover its decode and its share of the batch's predict call; the
    mean over rows is seconds per input.  ``kind`` 'embedding' reports the
    longest vector (0 if all failed); 'segmentation' reports per-image success
    and failure counts."""
    scored = apply_model(df.select(column), model, column, "__out", "__err",
                         timing_column="__sec")
    tag_map = F.create_map(*[x for kv in sorted(tags.items()) for x in (F.lit(kv[0]), F.lit(kv[1]))])
    base = [F.lit(run_name).alias("run_name"), tag_map.alias("tags"),
            F.count(F.lit(1)).cast("bigint").alias("num_inputs")]
    if kind == "embedding":
        return scored.agg(
            *base,
            (F.sum("__sec") / F.count(F.lit(1))).alias("embedding_generation_time"),
            F.coalesce(F.max(F.when(F.col("__out").isNotNull(), F.size("__out"))), F.lit(0))
            .cast("bigint").alias("embedding_length"))
    return scored.agg(
        *base,
        (F.sum("__sec") / F.count(F.lit(1))).alias("segmentation_runtime"),
        F.count_if(F.col("__out").isNotNull()).cast("bigint").alias("num_successful_masks"),
        F.count_if(F.col("__out").isNull()).cast("bigint").alias("num_failed_masks"))
