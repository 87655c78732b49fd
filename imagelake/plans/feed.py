"""Jobs over the embedding table's change feed and the index it keeps in step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.operators.changes import (decisive_changes, feed_row_status, merge_into_table,
                                         row_digest, sync_audit, table_changes)
from imagelake.operators.changes import changes_until
from imagelake.operators.index_sync import create_index, index_entries, sync_index
from imagelake.operators.vector_index import collect_centroids
from imagelake.plans import sql_parts as sql
from imagelake.plans.common import corpus, embeddings, table
from imagelake.session import cut_lineage, work_path

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
HOT_KEYS = 10


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "embedding_changes")


def change_feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding change of every key (deletes kept as tombstones)."""
    return decisive_changes(feed(spark, tables_dir)).select(
        "file_path", "clip_embeddings", "id", "_change_type", "_commit_version",
        "_commit_timestamp")


def change_feed_validate(spark: SparkSession, tables_dir: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Rows and distinct rows per (change type, vector status); rows that are
    not ok are written to a quarantine table."""
    f = feed(spark, tables_dir)
    rows = row_digest(f).withColumn("status", feed_row_status(f))
    (rows.where(F.col("status") != "ok").drop("__row")
     .write.mode("errorifexists").parquet(quarantine_path or work_path(spark, "feed_quarantine")))
    per_row = rows.groupBy("__row", "_change_type", "status").agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy("_change_type", "status")
            .agg(F.sum("__n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))


def change_feed_commit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit: its time and the keys it inserted, updated and deleted."""
    f = row_digest(feed(spark, tables_dir))
    per_row = f.groupBy("__row", "file_path", "_change_type", "_commit_version",
                        "_commit_timestamp").agg(F.count(F.lit(1)).alias("__n"))
    t = F.col("_change_type")
    return (per_row.groupBy("_commit_version")
            .agg(F.min("_commit_timestamp").alias("commit_time"),
                 F.count_if(t == "insert").cast("bigint").alias("inserts"),
                 F.count_if(t == "update_postimage").cast("bigint").alias("updates"),
                 F.count_if(t == "update_preimage").cast("bigint").alias("preimages"),
                 F.count_if(t == "delete").cast("bigint").alias("deletes"),
                 F.count_distinct("file_path").alias("keys"),
                 (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows")))


def hot_key_change_counts(spark: SparkSession, tables_dir: str, top: int = HOT_KEYS) -> DataFrame:
    """The keys changed in the most commits, as a top-``top`` report."""
    f = feed(spark, tables_dir).where(F.col("_change_type").isin("insert", "update_postimage", "delete"))
    per_key = (f.select("file_path", "_commit_version").distinct()
               .groupBy("file_path")
               .agg(F.count(F.lit(1)).alias("changes"),
                    F.min("_commit_version").alias("first_version"),
                    F.max("_commit_version").alias("last_version")))
    leaders = per_key.orderBy(F.col("changes").desc(), F.col("file_path")).limit(top)
    # The window runs over at most ``top`` rows left by the limit.
    w = Window.orderBy(F.col("changes").desc(), F.col("file_path"))
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "file_path",
                          "changes", "first_version", "last_version")


def first_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's first version, one row per key: the row with the largest id."""
    e = embeddings(spark, tables_dir).where(F.col("file_path").isNotNull())
    return (e.groupBy("file_path")
            .agg(F.max_by(F.struct("clip_embeddings", "id"), F.col("id")).alias("__r"))
            .select("file_path", "__r.clip_embeddings", "__r.id"))


def table_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, deletes and update pairs from the first version to the version
    after every change in the feed."""
    old = first_version(spark, tables_dir).transform(cut_lineage)
    new = merge_into_table(old, decisive_changes(feed(spark, tables_dir)))
    return table_changes(old, new).select("file_path", "clip_embeddings", "id", "_change_type")


def merge_changes_into_table(spark: SparkSession, tables_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """Merge the whole feed into the embedding table (upsert and delete by key)
    in one table write, with the merge's own change rows written beside it."""
    base = table_dir or work_path(spark, "merged_table")
    start = embeddings(spark, tables_dir)
    decisive = decisive_changes(feed(spark, tables_dir)).transform(cut_lineage)
    merged = merge_into_table(start, decisive)
    touched = start.join(decisive.select("file_path", F.col("_change_type").alias("__last")), "file_path")
    latest = decisive.agg(F.max("_commit_version")).first()[0]
    removed = touched.select("file_path", "clip_embeddings", "id", F.when(
        F.col("__last") == "delete", "delete").otherwise("update_preimage").alias("_change_type"))
    known = touched.select("file_path").distinct().withColumn("__known", F.lit(True))
    written = (decisive.where(F.col("_change_type") != "delete").join(known, "file_path", "left")
               .select("file_path", "clip_embeddings", "id", F.when(
                   F.col("__known"), "update_postimage").otherwise("insert").alias("_change_type")))
    # Change rows first, the table last: a merged version is only visible once
    # the rows describing it exist.
    (removed.unionByName(written)
     .withColumn("_commit_version", F.lit((latest or 0) + 1).cast("bigint"))
     .withColumn("_commit_timestamp", F.current_timestamp())
     .write.mode("errorifexists").parquet(f"{base}/_change_feed"))
    merged.write.mode("errorifexists").parquet(f"{base}/data")
    return spark.read.parquet(f"{base}/data").select("file_path", "clip_embeddings", "id")


def index_sync_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one sync of the whole feed does to the index."""
    return sync_audit(corpus(spark, tables_dir).select("file_path"), feed(spark, tables_dir))


def _synced(spark: SparkSession, tables_dir: str, changes: DataFrame,
            root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "synced_index")
    cents = collect_centroids(table(spark, tables_dir, "index_centroids"))
    create_index(spark, root, corpus(spark, tables_dir), cents)
    index = sync_index(spark, root, changes)
    return index_entries(spark, index)


def sync_index_triggered(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """One triggered sync: the index built from the table, brought up to date
    with every change in the feed, written as a new complete version."""
    return _synced(spark, tables_dir, feed(spark, tables_dir), root)


def index_state_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = AS_OF,
                      root: str | None = None) -> DataFrame:
    """The index as it stood at ``moment``: only changes committed by then."""
    return _synced(spark, tables_dir, changes_until(feed(spark, tables_dir), moment), root)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) for the jobs above.
# --------------------------------------------------------------------------

DECIDING_CHANGES_SQL = f"""
SELECT file_path, clip_embeddings, id, _change_type, _commit_version, _commit_timestamp
FROM ({sql.DECISIVE})
"""

FEED_STATUS_COUNTS_SQL = f"""
WITH s AS (
  SELECT *, CASE
    WHEN _change_type IN ('insert', 'update_postimage') AND clip_embeddings IS NULL THEN 'null_vector'
    WHEN _change_type IN ('insert', 'update_postimage') AND len(clip_embeddings) <> 512 THEN 'bad_dimension'
    WHEN _change_type IN ('insert', 'update_postimage') AND {sql.bad_element('clip_embeddings')} THEN 'bad_element'
    WHEN _change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage') THEN 'ok'
    ELSE 'bad_type' END AS status
  FROM embedding_changes),
d AS (SELECT _change_type, status, count(*) AS n FROM s
      GROUP BY file_path, clip_embeddings, id, _change_type, _commit_version, _commit_timestamp, status)
SELECT _change_type, status, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM d GROUP BY _change_type, status
"""

COMMIT_SUMMARY_SQL = """
WITH d AS (SELECT file_path, _change_type, _commit_version, _commit_timestamp, count(*) AS n
           FROM embedding_changes
           GROUP BY file_path, clip_embeddings, id, _change_type, _commit_version, _commit_timestamp)
SELECT _commit_version, min(_commit_timestamp) AS commit_time,
       count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS updates,
       count(*) FILTER (WHERE _change_type = 'update_preimage')::BIGINT AS preimages,
       count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS deletes,
       count(DISTINCT file_path)::BIGINT AS keys,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM d GROUP BY _commit_version
"""

HOT_KEYS_SQL = """
WITH k AS (
  SELECT file_path, count(DISTINCT _commit_version) AS changes,
         min(_commit_version) AS first_version, max(_commit_version) AS last_version
  FROM embedding_changes WHERE _change_type <> 'update_preimage' GROUP BY file_path)
SELECT rank, file_path, changes::BIGINT AS changes, first_version, last_version FROM (
  SELECT *, row_number() OVER (ORDER BY changes DESC, file_path)::INT AS rank FROM k)
WHERE rank <= 10
"""

_FIRST_VERSION = """
SELECT file_path, clip_embeddings, id FROM image_embeddings WHERE file_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY id DESC) = 1
"""

_NEW_VERSION = f"""
SELECT o.file_path, o.clip_embeddings, o.id FROM ({_FIRST_VERSION}) o
WHERE o.file_path NOT IN (SELECT file_path FROM ({sql.DECISIVE}))
UNION ALL
SELECT file_path, clip_embeddings, id FROM ({sql.DECISIVE}) WHERE _change_type <> 'delete'
"""

FIRST_TO_LATEST_CHANGES_SQL = f"""
WITH o AS ({_FIRST_VERSION}), n AS ({_NEW_VERSION})
SELECT n.file_path, n.clip_embeddings, n.id, 'insert' AS _change_type
FROM n WHERE n.file_path NOT IN (SELECT file_path FROM o)
UNION ALL
SELECT o.file_path, o.clip_embeddings, o.id, 'delete' FROM o
WHERE o.file_path NOT IN (SELECT file_path FROM n)
UNION ALL
SELECT o.file_path, o.clip_embeddings, o.id, 'update_preimage' FROM o JOIN n USING (file_path)
WHERE o.id IS DISTINCT FROM n.id OR o.clip_embeddings IS DISTINCT FROM n.clip_embeddings
UNION ALL
SELECT n.file_path, n.clip_embeddings, n.id, 'update_postimage' FROM o JOIN n USING (file_path)
WHERE o.id IS DISTINCT FROM n.id OR o.clip_embeddings IS DISTINCT FROM n.clip_embeddings
"""

MERGED_TABLE_SQL = f"""
SELECT file_path, clip_embeddings, id FROM image_embeddings
WHERE file_path NOT IN (SELECT file_path FROM ({sql.DECISIVE})) OR file_path IS NULL
UNION ALL
SELECT file_path, clip_embeddings, id FROM ({sql.DECISIVE}) WHERE _change_type <> 'delete'
"""

SYNC_AUDIT_SQL = f"""
WITH s AS (SELECT DISTINCT file_path FROM ({sql.CORPUS})),
d AS (SELECT file_path,
             _change_type IN ('insert', 'update_postimage') AND {sql.valid('clip_embeddings')} AS ends,
             _change_type IN ('insert', 'update_postimage') AND NOT {sql.valid('clip_embeddings')} AS rejected
      FROM ({sql.DECISIVE})),
j AS (SELECT d.*, s.file_path IS NOT NULL AS started FROM d LEFT JOIN s USING (file_path)),
u AS (SELECT DISTINCT * FROM embedding_changes)
SELECT count(*)::BIGINT AS changed_keys,
       count(*) FILTER (WHERE ends AND NOT started)::BIGINT AS inserted,
       count(*) FILTER (WHERE ends AND started)::BIGINT AS updated,
       count(*) FILTER (WHERE NOT ends AND started)::BIGINT AS deleted,
       count(*) FILTER (WHERE rejected)::BIGINT AS rejected,
       ((SELECT count(*) FROM u WHERE _change_type <> 'update_preimage') - count(*))::BIGINT
         AS superseded_rows,
       ((SELECT count(*) FROM embedding_changes) - (SELECT count(*) FROM u))::BIGINT AS repeated_rows
FROM j
"""


def _synced_sql(moment_filter: str) -> str:
    decisive = f"""
SELECT * FROM embedding_changes
WHERE _change_type IN ('insert', 'update_postimage', 'delete') {moment_filter}
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY {sql.CHANGE_ORDER}) = 1
"""
    entries = f"""
SELECT file_path, id, clip_embeddings FROM ({sql.CORPUS})
WHERE file_path NOT IN (SELECT file_path FROM ({decisive}))
UNION ALL
SELECT file_path, id, clip_embeddings FROM ({decisive})
WHERE _change_type <> 'delete' AND {sql.valid('clip_embeddings')}
"""
    return f"SELECT file_path, id, cell::INT AS cell, clip_embeddings FROM ({sql.cells_of(entries, keep='file_path, id, clip_embeddings')})"


SYNCED_INDEX_SQL = _synced_sql("")

INDEX_AS_OF_SQL = _synced_sql("AND _commit_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'")

STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', _commit_timestamp) AS DATE) AS commit_date, _change_type,
       count(*)::BIGINT AS rows
FROM (SELECT DISTINCT * FROM embedding_changes) GROUP BY 1, 2
"""
