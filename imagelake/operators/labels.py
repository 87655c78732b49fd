"""Human labels: normalise, settle one label per file, find disagreement, vote.

Acts are first reduced per (file, normal form), whose number is bounded by the
label vocabulary, so per-file work never holds a file's raw acts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imagelake.functions.text import normal_label
from imagelake.functions.vectors import DEFAULT_DIM, is_valid_vector
from imagelake.operators.changes import change_rank


def label_acts(labels: DataFrame, key: str = "file_path") -> DataFrame:
    """Acts with their normal form ``norm``; acts normalising to nothing dropped."""
    return (labels.withColumn("norm", normal_label("label"))
            .where(F.col("norm").isNotNull() & F.col(key).isNotNull()))


def _per_form(acts: DataFrame, key: str) -> DataFrame:
    return acts.groupBy(key, "norm").agg(F.count(F.lit(1)).alias("n"),
                                         F.max("labeled_at").alias("last"))


def clean_labels(labels: DataFrame, key: str = "file_path") -> DataFrame:
    """One row per file: the label of its latest act (ties to the smallest
    normal form), that act's time, the file's acts and how many agree."""
    forms = _per_form(label_acts(labels, key), key)
    order = F.struct((-F.unix_micros("last")).alias("t"), F.col("norm"))
    return forms.groupBy(key).agg(
        F.min_by("norm", order).alias("label"),
        F.max("last").alias("labeled_at"),
        F.sum("n").cast("bigint").alias("acts"),
        F.min_by("n", order).cast("bigint").alias("agree"))


def label_disagreements(labels: DataFrame, key: str = "file_path") -> DataFrame:
    """Files whose acts carry at least two different normal forms."""
    acts = label_acts(labels, key)
    per_file = acts.groupBy(key).agg(
        F.array_sort(F.collect_set("norm")).alias("labels"),
        F.count(F.lit(1)).cast("bigint").alias("acts"),
        F.count_distinct("labeled_by").cast("bigint").alias("annotators"))
    return per_file.where(F.size("labels") >= 2)


def vectors_when_labelled(labels: DataFrame, feed: DataFrame, entries: DataFrame, key: str = "file_path",
                          vector: str = "clip_embeddings", dim: int = DEFAULT_DIM) -> DataFrame:
    """Every labelling act with the vector that its file had at that moment.

    It is that of the deciding change among those committed until then, or of the
    file's row in ``entries`` if nothing had changed yet.  Acts whose file had been
    deleted, or had no valid vector, are left out; repeated acts count once.

    Changes are first reduced to one row per key and commit, for labelled files only.
    A running maximum over these and the acts, in order of time, then finds the
    deciding change of every act without pairing acts with changes.
    """
    acts = label_acts(labels, key).select(
        key, F.col("labeled_at").alias("at"), F.struct(F.col("norm").alias("label"), "labeled_by").alias("act")).distinct()
    commits = (feed.where(F.col("_change_type").isin("insert", "update_postimage", "delete"))
               .join(acts.select(key), key, "left_semi")
               .groupBy(key, F.col("_commit_timestamp").alias("at"), "_commit_version")
               .agg(F.max(change_rank(vector=vector)).alias("change")).drop("_commit_version"))
    until = Window.partitionBy(key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = (commits.unionByName(acts, allowMissingColumns=True)
            .withColumn("change", F.max("change").over(until)).where(F.col("act").isNotNull()))
    then = (F.when(F.col("change").isNull(), F.col("stored"))
            .when(F.col("change.__is_delete") == 0, F.col("change.__vector")))
    return (seen.join(entries.select(key, F.col(vector).alias("stored")), key, "left")
            .select(key, "act.label", F.col("at").alias("labeled_at"), "act.labeled_by",
                    F.col("change._commit_version").alias("_commit_version"), then.alias(vector))
            .where(is_valid_vector(vector, dim)))


def majority_vote(neighbors: DataFrame, key: str, label: str) -> DataFrame:
    """Per ``key``: the most frequent ``label`` among its rows (ties to the
    smallest label) and its count."""
    counts = neighbors.groupBy(key, label).agg(F.count(F.lit(1)).alias("votes"))
    order = F.struct((-F.col("votes")).alias("v"), F.col(label))
    return counts.groupBy(key).agg(F.min_by(label, order).alias("predicted"),
                                   F.max("votes").cast("bigint").alias("votes"))
