"""Running daily counts of change-feed rows by change type, from a stream.

Identical feed rows count once, even when they arrive in different
micro-batches: the stream keeps a de-duplication state keyed by a digest of the
whole row, and appends the date and type of each new row to a table.  There is no
watermark, so late rows still count in their own (UTC) date.  The counts are read
from that table, so they outlast the stream and its session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from imagelake.operators.changes import row_digest
from imagelake.streaming.ingest import use_rocksdb_state

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def start_feed_counts(feed: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the date and type of every row not seen before to ``table_path``."""
    use_rocksdb_state(feed.sparkSession)
    rows = (row_digest(feed).dropDuplicates(["__row"])
            .select(utc_date("_commit_timestamp").alias("commit_date"), "_change_type"))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def feed_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``commit_date, _change_type, rows`` of all that has arrived so far."""
    return (spark.read.schema("commit_date date, _change_type string").parquet(table_path)
            .groupBy("commit_date", "_change_type").agg(F.count(F.lit(1)).alias("rows")))
