"""Clustering, labels and classification over the stored embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.classify import predict, train_classifier
from imagelake.operators.inference import embed_images
from imagelake.operators.kmeans import kmeans_from
from imagelake.operators.labels import clean_labels, label_disagreements, majority_vote, vectors_when_labelled
from imagelake.operators.vector_index import (Centroids, assign_cells, choose_pivots,
                                              collect_centroids, new_index_path, search,
                                              write_index)
from imagelake.plans import sql_parts as sql
from imagelake.plans.common import corpus, table, with_scan_key
from imagelake.session import cut_lineage, small_frame, work_path

K = 10
MAX_ROUNDS = 20


def retrained_centroids(spark: SparkSession, tables_dir: str) -> tuple[Centroids, np.ndarray]:
    init = collect_centroids(table(spark, tables_dir, "index_centroids"))
    cents, counts, _ = kmeans_from(corpus(spark, tables_dir), "clip_embeddings", init, MAX_ROUNDS)
    return cents, counts


def kmeans_index_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64 index centroids retrained by k-means from their current values."""
    cents, counts = retrained_centroids(spark, tables_dir)
    pdf = pd.DataFrame({"cell": cents.cells.astype("int32"), "centroid": list(cents.vectors),
                        "points": counts.astype("int64")})
    return small_frame(spark, pdf, "cell int, centroid array<double>, points bigint")


def image_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored image's cluster under the retrained centroids."""
    cents, _ = retrained_centroids(spark, tables_dir)
    return assign_cells(corpus(spark, tables_dir), "clip_embeddings", cents).select(
        "file_path", "cell", F.col("cell_distance").alias("distance"))


def label_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One settled, normalised label per labelled file."""
    return clean_labels(table(spark, tables_dir, "image_labels")).select(
        "file_path", "label", "labeled_at", "acts", "agree")


def label_disagreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled files whose annotators disagree, for review before training."""
    return label_disagreements(table(spark, tables_dir, "image_labels")).select(
        "file_path", "labels", "acts", "annotators")


def label_vectors_when_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every human label with the vector of the picture that the annotator saw."""
    return vectors_when_labelled(table(spark, tables_dir, "image_labels"), table(spark, tables_dir, "embedding_changes"),
                                 corpus(spark, tables_dir))


def labelled_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = clean_labels(table(spark, tables_dir, "image_labels")).select("file_path", "label")
    return corpus(spark, tables_dir).join(labels, "file_path")


def label_knn_vote(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """A label for every stored image by majority vote of its k nearest
    labelled images (itself excluded)."""
    labelled = labelled_entries(spark, tables_dir).transform(cut_lineage)
    index = write_index(labelled.select("file_path", "clip_embeddings", "id"),
                        choose_pivots(labelled, "clip_embeddings", "file_path"),
                        new_index_path(work_path(spark, "label_index")))
    queries = corpus(spark, tables_dir).select("file_path", "clip_embeddings")
    near = search(index, queries, query_key="file_path", query_vector="clip_embeddings", k=k,
                  exact=True, exclude_self="file_path", result_key="neighbor")
    voted = near.join(labelled.select(F.col("file_path").alias("neighbor"), "label"), "neighbor")
    return majority_vote(voted, "file_path", "label").select("file_path", "predicted", "votes")


def compare_embedding_models(spark: SparkSession, tables_dir: str, new_model: ImageModel | None = None, k: int = K) -> DataFrame:
    """For the stored vectors (model ``current``) and those of another encoder (``new``), how
    often an image's ``k`` nearest images carry its label, by label.  Both are measured on
    the same labelled images: those with a valid stored vector and a file that decodes."""
    labelled = labelled_entries(spark, tables_dir).select("file_path", "id", "label", F.col("clip_embeddings").alias("current")).transform(cut_lineage)
    files = with_scan_key(table(spark, tables_dir, "image_files")).select("file_path", "content")
    fresh = (embed_images(files.join(labelled.select("file_path"), "file_path", "left_semi"), new_model or GridMeanEncoder(), output="new")
             .where("new IS NOT NULL").select("file_path", "new").dropDuplicates(["file_path"]))
    images = labelled.join(fresh, "file_path").transform(cut_lineage)
    sizes = images.groupBy("label").agg(F.count("*").alias("images"))
    out = None
    for model in ("current", "new"):
        entries = images.select("file_path", F.col(model).alias("clip_embeddings"), "label")
        if images.isEmpty():
            shares = spark.createDataFrame([], "label string, precision_at_10 double")
        else:
            index = write_index(entries, choose_pivots(entries, "clip_embeddings", "file_path"),
                                new_index_path(work_path(spark, "compared")), "file_path", "clip_embeddings", ("label",))
            near = search(index, entries, query_key="file_path", query_vector="clip_embeddings", k=k, exact=True,
                          exclude_self="file_path", result_key="neighbour", payload=("label",)).withColumnRenamed("label", "found")
            shares = (near.join(images.select("file_path", "label"), "file_path")
                      .groupBy("label", "file_path").agg(F.avg((F.col("found") == F.col("label")).cast("int")).alias("share"))
                      .groupBy("label").agg(F.avg("share").alias("precision_at_10")))
        rows = sizes.join(shares, "label", "left").select(F.lit(model).alias("model"), "label", "images", "precision_at_10")
        out = rows if out is None else out.unionByName(rows)
    return out


def image_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                     predictions_path: str | None = None) -> DataFrame:
    """Train a classifier on labelled embeddings, save it, and write a
    predicted label for every stored image."""
    train = labelled_entries(spark, tables_dir)
    model = train_classifier(train)
    model.write().save(model_path or work_path(spark, "classifier"))
    target = predictions_path or work_path(spark, "predictions")
    predict(model, corpus(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("file_path", "predicted")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) for the jobs above.
# --------------------------------------------------------------------------

# Full-width ASCII letters, digits and signs and the ideographic space, and
# the characters NFKC maps them to; the labels use no other compatibility forms.
_WIDE = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_NARROW = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def _normal_form_sql(col: str) -> str:
    wide, narrow = _WIDE.replace("'", "''"), _NARROW.replace("'", "''")
    return (f"nullif(lower(regexp_replace(translate(nfc_normalize({col}), '{wide}', '{narrow}'),"
            f" '^\\s+|\\s+$', '', 'g')), '')")


_ACTS = f"""
SELECT file_path, labeled_at, labeled_by, {_normal_form_sql('label')} AS norm FROM image_labels
WHERE {_normal_form_sql('label')} IS NOT NULL AND file_path IS NOT NULL
"""

SETTLED_LABELS_SQL = f"""
WITH a AS ({_ACTS}),
w AS (SELECT file_path, norm AS label, labeled_at FROM a
      QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY labeled_at DESC, norm) = 1)
SELECT w.file_path, w.label, w.labeled_at, count(*)::BIGINT AS acts,
       count(*) FILTER (WHERE a.norm = w.label)::BIGINT AS agree
FROM w JOIN a USING (file_path) GROUP BY w.file_path, w.label, w.labeled_at
"""

LABEL_DISAGREEMENTS_SQL = f"""
WITH a AS ({_ACTS})
SELECT file_path, list_sort(list(DISTINCT norm)) AS labels, count(*)::BIGINT AS acts,
       count(DISTINCT labeled_by)::BIGINT AS annotators
FROM a GROUP BY file_path HAVING count(DISTINCT norm) >= 2
"""

VECTORS_AT_LABELLING_SQL = f"""
WITH a AS (SELECT DISTINCT file_path, norm AS label, labeled_at, labeled_by FROM ({_ACTS})),
d AS (SELECT a.*, e._change_type, e._commit_version, e.clip_embeddings
      FROM a LEFT JOIN embedding_changes e ON e.file_path = a.file_path AND e._commit_timestamp <= a.labeled_at
        AND e._change_type IN ('insert', 'update_postimage', 'delete')
      QUALIFY row_number() OVER (PARTITION BY a.file_path, a.label, a.labeled_at, a.labeled_by
                                 ORDER BY e._commit_version DESC NULLS LAST,
                                   (e._change_type = 'delete') DESC, e.id DESC, (e.clip_embeddings IS NOT NULL) DESC,
                                   len(e.clip_embeddings) DESC NULLS LAST, e.clip_embeddings DESC NULLS LAST) = 1),
v AS (SELECT d.file_path, d.label, d.labeled_at, d.labeled_by, d._commit_version,
             CASE WHEN d._change_type IS NULL THEN c.clip_embeddings
                  WHEN d._change_type <> 'delete' THEN d.clip_embeddings END AS clip_embeddings
      FROM d LEFT JOIN ({sql.CORPUS}) c ON c.file_path = d.file_path)
SELECT * FROM v WHERE {sql.valid('clip_embeddings')}
"""

NEIGHBOUR_LABEL_VOTE_SQL = f"""
WITH c AS ({sql.CORPUS}),
l AS (SELECT c.file_path, c.clip_embeddings, s.label FROM c JOIN ({SETTLED_LABELS_SQL}) s USING (file_path)),
n AS (SELECT * FROM (
        SELECT c.file_path, l.label,
               row_number() OVER (PARTITION BY c.file_path
                                  ORDER BY {sql.dist('c.clip_embeddings', 'l.clip_embeddings')}, l.file_path) AS r
        FROM c, l WHERE c.file_path <> l.file_path) WHERE r <= 10),
v AS (SELECT file_path, label, count(*) AS votes FROM n GROUP BY file_path, label)
SELECT file_path, label AS predicted, votes::BIGINT AS votes FROM v
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY votes DESC, label) = 1
"""
