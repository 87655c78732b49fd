"""Jobs that keep the embedding table and its index in step with the image folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.changes import decisive_changes, merge_into_table
from imagelake.operators.embedding_table import create_table, open_table, reembed, refresh_from_scan, sync_from_table
from imagelake.operators.index_sync import create_index, index_entries, open_version
from imagelake.operators.vector_index import collect_centroids
from imagelake.plans.common import DIM, corpus, embeddings, scanned_rows, table, with_scan_key
from imagelake.session import cut_lineage, work_path


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_scan_key(scanned_rows(spark, tables_dir)).select("file_path", "content")


def update_table_and_index(spark: SparkSession, tables_dir: str, model: ImageModel | None = None,
                           root: str | None = None) -> DataFrame:
    """Bring the embedding table in line with a new scan, then the index with the changes
    that the table recorded.  Both are kept below ``root`` and made from the saved
    embeddings at first; run again, the job changes nothing.  Returns the index entries."""
    root = root or work_path(spark, "library")
    saved = open_table(spark, f"{root}/table")
    if saved is None:
        saved = create_table(embeddings(spark, tables_dir), f"{root}/table")
        create_index(spark, f"{root}/index", corpus(spark, tables_dir), collect_centroids(table(spark, tables_dir, "index_centroids")))
    refresh_from_scan(saved, _scan(spark, tables_dir), model or GridMeanEncoder(length=DIM))
    sync_from_table(spark, f"{root}/index", saved)
    return index_entries(spark, open_version(spark, f"{root}/index"))


def stale_embeddings(spark: SparkSession, tables_dir: str, feed: DataFrame) -> DataFrame:
    """``(file_path, modificationTime, embedded_at, id)`` of scanned files that are newer than
    the last change of their embedding; deleted ones and those never changed are left."""
    files = with_scan_key(scanned_rows(spark, tables_dir)).select("file_path", "modificationTime").dropDuplicates(["file_path"])
    last = decisive_changes(feed).where("_change_type != 'delete'").select("file_path", "id", F.col("_commit_timestamp").alias("embedded_at"))
    return files.join(last, "file_path").where("modificationTime > embedded_at").select("file_path", "modificationTime", "embedded_at", "id")


def reembed_overwritten_files(spark: SparkSession, tables_dir: str, model: ImageModel | None = None,
                              root: str | None = None) -> DataFrame:
    """Embed every file again that was overwritten after its embedding was committed, and
    commit the new vectors to the table below ``root`` (new: the saved embeddings with the
    change feed applied)."""
    feed = table(spark, tables_dir, "embedding_changes")
    merged = merge_into_table(embeddings(spark, tables_dir), decisive_changes(feed))
    last = feed.agg(F.max("_commit_version")).first()[0]
    saved = create_table(merged, f"{root or work_path(spark, 'reembedded')}/table", version=(last or 0) + 1)
    stale = stale_embeddings(spark, tables_dir, feed).transform(cut_lineage)
    fresh = reembed(saved, _scan(spark, tables_dir), stale, model or GridMeanEncoder())
    return stale.join(fresh.select("file_path", "clip_embeddings"), "file_path").select(
        "file_path", "modificationTime", "embedded_at", "id", "clip_embeddings")
