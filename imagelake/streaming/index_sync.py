"""Keep the vector index in step with the change feed read as a stream.

Each trigger has two steps:

1. The feed stream (new files in the feed folder) is appended to a staging
   table by the Parquet file sink, checkpointed, so a restart reads only
   unseen files and a replayed micro-batch is not written twice.
2. The staged files that no index version names as its source yet are folded into
   the next index version (``operators.index_sync``), whose key state remembers every
   key's last applied change, deletes included, so a late or replayed change
   can never undo a newer one.

The index after the last trigger equals one triggered sync of the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, FloatType, LongType, StringType, StructField,
                               StructType, TimestampType)

from imagelake.operators.index_sync import (path_exists, open_version, sync_index,
                                            version_folders)
from imagelake.operators.vector_index import CellIndex
from imagelake.session import cut_lineage

FEED_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("clip_embeddings", ArrayType(FloatType())),
    StructField("id", LongType()),
    StructField("_change_type", StringType()),
    StructField("_commit_version", LongType()),
    StructField("_commit_timestamp", TimestampType()),
])

def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).parquet(folder)


def start_staging(feed: DataFrame, staging_path: str, checkpoint: str) -> StreamingQuery:
    """Append the available feed rows to the staging table, then stop."""
    return (feed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(staging_path))


def synced_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged files (a column ``file``) that complete versions were made from."""
    folders = [f"{f}/sources" for f in version_folders(spark, root).values() if path_exists(spark, f"{f}/sources")]
    return spark.read.schema("file string").parquet(*folders) if folders else spark.createDataFrame([], "file string")


def sync_from_staging(spark: SparkSession, root: str, staging_path: str) -> CellIndex:
    """Fold the staged files not synced yet into a new version (no new version when
    nothing new was staged).  Files count as synced once their version is complete,
    so a stopped sync or a clock set back leaves none out."""
    staged = spark.read.schema(FEED_SCHEMA).parquet(staging_path).withColumn("file", F.col("_metadata.file_path"))
    fresh = staged.join(synced_files(spark, root), "file", "left_anti").transform(cut_lineage)
    if fresh.isEmpty():
        return open_version(spark, root)
    return sync_index(spark, root, fresh.drop("file"), sources=fresh.select("file").distinct())


def sync_index_stream(spark: SparkSession, feed_folder: str, staging_path: str,
                      checkpoint: str, root: str) -> CellIndex:
    """One trigger: stage what is available in the feed folder, then sync it
    into the index and stop.  Run it on a schedule; each run resumes from the
    stream checkpoint."""
    query = start_staging(feed_stream(spark, feed_folder), staging_path, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"staging stream failed: {query.exception()}")
    return sync_from_staging(spark, root, staging_path)
