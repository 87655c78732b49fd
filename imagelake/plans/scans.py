"""Jobs over the image-folder scan: listings, keys, ids, duplicates, formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.functions.paths import extension
from imagelake.operators.decode_report import byte_format
from imagelake.plans import sql_parts as sql
from imagelake.plans.common import (GLOB, IMAGE_ROOT, all_files, scanned_rows, table,
                                    with_folder, with_scan_key)
from imagelake.session import work_path
from imagelake.sources.files import list_listing, with_row_id

LISTED_FOLDER = IMAGE_ROOT + "stock/medium/"
PREVIOUS_RUN = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive ``*.jpg`` scan of the image root: metadata and bytes, one row
    per listed file (a file listed twice is returned twice)."""
    return scanned_rows(spark, tables_dir).select("path", "modificationTime", "length", "content")


def image_listing(spark: SparkSession, tables_dir: str, folder: str = LISTED_FOLDER) -> DataFrame:
    """``*.jpg`` files directly inside one folder, without their bytes."""
    return list_listing(table(spark, tables_dir, "image_files"), folder, GLOB)


def image_file_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed path with its URI form, the embedding table's key."""
    return with_scan_key(all_files(spark, tables_dir).select("path"))


def row_id_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique 64-bit id for every listing row, repeats included."""
    return with_row_id(table(spark, tables_dir, "image_files").select("path"), "id")


def sample_model_inputs(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` scanned images by path, as a repeatable model-trial input.
    ``orderBy().limit()`` plans as a per-partition top-n, so only ``n`` rows
    per partition reach the final merge."""
    rows = scanned_rows(spark, tables_dir)
    first = rows.select("path").distinct().orderBy("path").limit(n)
    # ``first`` holds at most n rows, so broadcasting it is bounded by n.
    return (rows.join(F.broadcast(first), "path").dropDuplicates(["path"])
            .select("path", "content").orderBy("path"))


def image_scan_modified_since(spark: SparkSession, tables_dir: str,
                              moment: dt.datetime = PREVIOUS_RUN,
                              state_dir: str | None = None) -> DataFrame:
    """Scanned files modified strictly after the previous run's moment.  The
    filter is on metadata only, so older files' bytes are never read; the new
    moment (the latest modification time taken) is recorded for the next run."""
    rows = (scanned_rows(spark, tables_dir)
            .where(F.col("modificationTime") > F.lit(moment))
            .select("path", "modificationTime", "length")
            .dropDuplicates(["path"]))
    target = state_dir or work_path(spark, "scan_state")
    (rows.agg(F.max("modificationTime").alias("moment"))
     .select(F.coalesce("moment", F.lit(moment)).alias("moment"))
     .coalesce(1).write.mode("overwrite").parquet(target))
    return rows


def duplicate_scan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths the listing holds more than once, with their row counts."""
    return (table(spark, tables_dir, "image_files").groupBy("path")
            .agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1))


def exact_duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned images whose bytes are identical under different paths.

    Bytes are hashed where they are read, so only (hash, path, length) is
    shuffled, and the group is formed by an aggregate with partial steps."""
    hashed = scanned_rows(spark, tables_dir).select(
        F.sha2("content", 256).alias("content_hash"), "path", "length").distinct()
    return (hashed.groupBy("content_hash")
            .agg(F.array_sort(F.collect_set("path")).alias("paths"),
                 F.count(F.lit(1)).alias("copies"), F.max("length").alias("length"))
            .where(F.col("copies") >= 2))


def image_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per (name extension, format sniffed from the bytes)."""
    files = (table(spark, tables_dir, "image_files")
             .select("path", extension("path").alias("extension"),
                     byte_format("content", "length").alias("format"), "length")
             .dropDuplicates(["path"]))
    return (files.groupBy("extension", "format")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")))


def approx_distinct_images(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contents per folder and overall (folder null), from
    HyperLogLog++ sketches over a content digest; exact distinct path counts."""
    rows = with_folder(scanned_rows(spark, tables_dir)).select(
        "folder", "path", F.sha2("content", 256).alias("h"))
    return (rows.rollup("folder")
            .agg(F.approx_count_distinct("h", rsd).cast("double").alias("distinct_contents"),
                 F.count_distinct("path").alias("files")))




# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) for the jobs above.
# --------------------------------------------------------------------------

SCANNED_JPG_ROWS_SQL = f"""
SELECT path, modificationTime, "length", content FROM image_files WHERE {sql.scan_rule()}
"""

FOLDER_JPG_LISTING_SQL = f"""
SELECT DISTINCT path, "length" FROM image_files
WHERE {sql.scan_rule(root=LISTED_FOLDER)} AND NOT contains(substr(path, {len(LISTED_FOLDER) + 1}), '/')
"""

PATH_URI_KEYS_SQL = f"""
SELECT DISTINCT path, {sql.uri('path')} AS file_path FROM image_files
"""

FIRST_SCANNED_IMAGE_SQL = f"""
SELECT DISTINCT path, content FROM ({sql.SCANNED}) ORDER BY path LIMIT 1
"""

SCANNED_AFTER_MOMENT_SQL = f"""
SELECT DISTINCT path, modificationTime, "length" FROM image_files
WHERE {sql.scan_rule()} AND modificationTime > TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

REPEATED_LISTING_PATHS_SQL = """
SELECT path, count(*) AS times FROM image_files GROUP BY path HAVING count(*) > 1
"""

IDENTICAL_CONTENT_GROUPS_SQL = f"""
WITH s AS (SELECT DISTINCT path, sha256(content) AS h, "length" FROM ({sql.SCANNED}))
SELECT h AS content_hash, list_sort(list(path)) AS paths, count(*) AS copies,
       max("length") AS "length"
FROM s GROUP BY h HAVING count(*) >= 2
"""

EXTENSION_FORMAT_CENSUS_SQL = """
WITH f AS (
  SELECT DISTINCT path, "length",
    lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '^.+\\.([^.]*)$', 1)) AS extension,
    CASE WHEN "length" = 0 THEN 'empty'
         WHEN substr(hex(content), 1, 16) = '89504E470D0A1A0A' THEN 'png'
         WHEN substr(hex(content), 1, 4) = '5036'
              AND substr(hex(content), 5, 2) IN ('20', '09', '0A', '0B', '0C', '0D') THEN 'ppm'
         ELSE 'other' END AS format
  FROM image_files)
SELECT extension, format, count(*) AS files, sum("length")::BIGINT AS bytes
FROM f GROUP BY extension, format
"""
