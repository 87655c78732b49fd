"""Embed image files as they arrive, appending to the embedding table.

The source is a file stream in binary-file shape: either Spark's
``binaryFile`` source over the image folders, or a folder where an upstream
lister drops Parquet batches of listing rows.  The stream

- keeps only files the scan rule takes (``*.jpg``, non-empty, no hidden or
  staging segment below the root);
- remembers every path it has taken (streaming de-duplication state), so a
  file listed again or a replayed batch never produces a second row;
- embeds each new file with the model, null when it cannot be decoded;
- appends to a Parquet table through the file sink, whose commit log together
  with the checkpoint makes each micro-batch land exactly once.

Run it with ``trigger(availableNow=True)`` to process what has arrived and
stop; restarting from the same checkpoint processes only unseen files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from imagelake.functions.paths import file_uri, scan_rule
from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.inference import embed_images
from imagelake.sources.files import BINARY_FILE_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen paths, per-key versions) in RocksDB on
    local disk rather than on the executor heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def binary_file_stream(spark: SparkSession, folder: str, glob: str = "*.jpg") -> DataFrame:
    """Files arriving under ``folder`` (recursively), with the declared schema."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder))


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Parquet batches of listing rows (binary-file schema) arriving in ``folder``."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def embedding_rows(files: DataFrame, root: str, glob: str = "*.jpg",
                   model: ImageModel | None = None) -> DataFrame:
    """``file_path, clip_embeddings, id`` for each new file the scan rule takes.

    The id is a 64-bit hash of the key: stable across restarts and replays,
    and unique with overwhelming probability (a clash needs about 2^32 keys)."""
    taken = files.where(scan_rule("path", "length", root, glob, recursive=True))
    first_seen = taken.dropDuplicates(["path"])
    keyed = first_seen.select(file_uri("path").alias("file_path"), "content")
    embedded = embed_images(keyed, model or GridMeanEncoder())
    return embedded.select("file_path", "clip_embeddings",
                           F.xxhash64("file_path").alias("id"))


def start_ingest(files: DataFrame, table_path: str, checkpoint: str, root: str,
                 glob: str = "*.jpg", model: ImageModel | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when caught up."""
    use_rocksdb_state(files.sparkSession)
    writer = (embedding_rows(files, root, glob, model).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)
