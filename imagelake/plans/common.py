"""Shared steps of the named jobs: the standard tables and their cleaned forms.

A job takes the folder holding the standard Parquet tables (``image_files``,
``image_embeddings``, ``embedding_changes``, ``search_requests``,
``image_labels``, ``index_centroids``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.functions.paths import file_uri, folder_of
from imagelake.operators.validate import latest_valid_entries
from imagelake.sources.files import scan_listing
from imagelake.sources.tables import read_parquet

# Root of the image lake that the file listing covers.
IMAGE_ROOT = "file:/lake/images/"
GLOB = "*.jpg"
DIM = 512


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, tables_dir, name)


def scanned_rows(spark: SparkSession, tables_dir: str, root: str = IMAGE_ROOT,
                 glob: str = GLOB) -> DataFrame:
    """Listing rows a recursive ``glob`` scan of ``root`` returns, repeats kept."""
    return scan_listing(table(spark, tables_dir, "image_files"), root, glob, recursive=True)


def scanned_files(spark: SparkSession, tables_dir: str, root: str = IMAGE_ROOT,
                  glob: str = GLOB) -> DataFrame:
    """One row per distinct scanned path (a repeated listing row is a copy)."""
    return scanned_rows(spark, tables_dir, root, glob).dropDuplicates(["path"])


def all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct listed path, whatever its name."""
    return table(spark, tables_dir, "image_files").dropDuplicates(["path"])


def with_scan_key(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", file_uri("path"))


def with_folder(df: DataFrame, source: str = "path") -> DataFrame:
    return df.withColumn("folder", folder_of(source))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "image_embeddings")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index entries: per file_path its valid row (512 clean elements) with the
    largest id; ``file_path, id, clip_embeddings``."""
    return latest_valid_entries(embeddings(spark, tables_dir), "file_path", "clip_embeddings",
                                "id", DIM).select("file_path", "id", "clip_embeddings")


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests, a retried request (an exact repeat) counted once."""
    return table(spark, tables_dir, "search_requests").dropDuplicates(["request_id"])
