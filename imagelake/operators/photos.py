"""Photo folders read with Spark's image source.

The JVM decodes JPEG, PNG and other formats; models get its pixels, so no imaging
library is needed on the Python side.  The source may return a half-filled picture for
a file that is cut short, so each file's bytes are checked as well: the segments of a
JPEG up to its end marker, the chunks and checksums of a PNG.  Only the file's key and
the finding leave that check, never the bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from imagelake.functions.paths import file_uri
from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.audit import reconcile
from imagelake.operators.codecs import PNG_SIGNATURE, DecodeError, decode_png
from imagelake.operators.inference import apply_model
from imagelake.sources.files import DEFAULT_GLOB, scan_images, with_row_id
from imagelake.sources.tables import CHANGE_FEED_PROPERTY, read_table, save_table

JPEG_START = b"\xff\xd8\xff"
# A marker that opens a segment or ends the file, not one within compressed data.
_MARKER = re.compile(rb"\xff+([^\xff\x00\x01\xd0-\xd7])")
_SCAN, _END = 0xDA, 0xD9


def photo_format(data: bytes | None) -> str | None:
    """``jpeg`` or ``png``, by the first bytes."""
    if data and data[:3] == JPEG_START:
        return "jpeg"
    return "png" if data and data[:8] == PNG_SIGNATURE else None


def jpeg_fault(data: bytes) -> str | None:
    """What makes a JPEG incomplete, null if its picture is followed by an end marker.
    Segments are stepped over, so that the end of an embedded preview doesn't count."""
    at, has_picture = 2, False
    while marker := _MARKER.search(data, at):
        kind, at = marker[1][0], marker.end()
        if kind == _END:
            return None if has_picture else "JPEG without a picture"
        has_picture |= kind == _SCAN
        at += int.from_bytes(data[at:at + 2], "big")
    return "JPEG cut short"


def photo_fault(data: bytes | None) -> str | None:
    """Why a file is not a complete JPEG or PNG, null if it is one."""
    kind = photo_format(data)
    if kind == "jpeg":
        return jpeg_fault(data)
    if kind is None:
        return "neither JPEG nor PNG"
    try:
        decode_png(data)
    except DecodeError as fault:
        return str(fault)
    return None


@F.pandas_udf(StringType())
def _fault(contents: pd.Series) -> pd.Series:
    return pd.Series([photo_fault(bytes(x) if x is not None else None) for x in contents], dtype=object)


def source_raster(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """An image source row as an RGB array: grey is copied, alpha dropped."""
    if not data or height is None or height < 1:
        raise DecodeError("the image source could not decode the file")
    pixels = np.frombuffer(data, np.uint8).reshape(int(height), int(width), int(channels))
    return np.repeat(pixels, 3, axis=2) if channels == 1 else np.ascontiguousarray(pixels[:, :, 2::-1])


def require_decoder(spark: SparkSession, name: str = "jpeg") -> None:
    """Fail when the JVM can't read a format, instead of finding every file broken."""
    if not spark._jvm.javax.imageio.ImageIO.getImageReadersByFormatName(name).hasNext():
        raise RuntimeError(f"this Java installation has no {name} decoder")


def read_photos(spark: SparkSession, root: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Image source rows of a folder tree: ``file_path`` (a URI) and the source's columns
    ``height, width, nChannels, data``."""
    images = (spark.read.format("image").option("dropInvalid", "false").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true").load(root))
    return images.select(F.col("image.origin").alias("file_path"), "image.height", "image.width", "image.nChannels", "image.data")


def embed_photos(spark: SparkSession, root: str, model: ImageModel | None = None, glob: str = DEFAULT_GLOB) -> DataFrame:
    """``(file_path, clip_embeddings, error)``: one row for each file that a recursive
    scan of ``root`` finds.  A file that isn't a complete JPEG or PNG, or that the model
    fails on, has a null vector and an error."""
    require_decoder(spark)
    files = scan_images(spark, root, glob).select(file_uri("path").alias("file_path"), _fault.asNondeterministic()("content").alias("fault"))
    photos = read_photos(spark, root, glob).select("file_path", F.struct("height", "width", "nChannels", "data").alias("photo"))
    vectors = apply_model(photos, model or GridMeanEncoder(), "photo", "vector", "model_error", decode=lambda photo: source_raster(*photo))
    whole = F.col("fault").isNull()
    return (files.join(vectors.select("file_path", "vector", "model_error"), "file_path", "left")
            .select("file_path", F.when(whole, F.col("vector")).alias("clip_embeddings"),
                    F.coalesce("fault", "model_error").alias("error")))


def embed_photo_folder(spark: SparkSession, root: str, table_name: str, model: ImageModel | None = None, glob: str = DEFAULT_GLOB,
                       published_root: str | None = None, schema_location: str | None = None) -> DataFrame:
    """Scan a folder tree, embed every photo and save the embedding table
    ``file_path, clip_embeddings, id`` with its change feed enabled; fails if it exists.

    Beside it are saved ``<table>_counts`` (rows and distinct paths of scan and table) and
    ``<table>_errors`` (files without a vector, and why).  ``published_root`` takes the place
    of ``root`` in the keys, for folders that are mounted elsewhere than the address they
    are known by.  Returns the saved table."""
    found = embed_photos(spark, root, model, glob)
    if published_root:
        inside = F.substr("file_path", F.length(file_uri(F.lit(root.rstrip("/") + "/"))) + 1)
        found = found.withColumn("file_path", F.concat(file_uri(F.lit(published_root.rstrip("/") + "/")), inside))
    save_table(with_row_id(found), table_name + "_embedded", schema_location=schema_location)
    embedded = read_table(spark, table_name + "_embedded")  # the model runs once
    save_table(embedded.select("file_path", "clip_embeddings", "id"), table_name, properties={CHANGE_FEED_PROPERTY: "true"})
    save_table(embedded.where("error IS NOT NULL").select("file_path", "error"), table_name + "_errors")
    saved = read_table(spark, table_name)
    save_table(reconcile(scan_images(spark, root, glob).select("path"), saved, "path", "file_path"), table_name + "_counts")
    spark.sql(f"DROP TABLE {table_name}_embedded")
    return saved


SOURCE_FIELDS = "format string, height int, width int, channels int, data binary, max_difference int"


def decode_photos(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``(file_path, format, height, width, channels, data, max_difference)``: every JPEG and
    PNG of a folder tree, whatever its name, as the image source decodes it.

    ``data`` holds a pixel's grey, or blue, green, red and alpha.  ``max_difference`` is the
    largest difference from the colours that the bytes decoder gives for a PNG, null for
    a JPEG, which it can't read.  Broken files have nulls after ``format``."""
    require_decoder(spark)
    known = [F.lit(x).cast("binary") for x in (JPEG_START, PNG_SIGNATURE)]
    files = (scan_images(spark, root, glob).where((F.substring("content", 1, 3) == known[0]) | (F.substring("content", 1, 8) == known[1]))
             .select(file_uri("path").alias("file_path"), "content"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = [row.file_path, photo_format(row.content), None, None, None, None, None]
                if photo_fault(row.content) is None and row.data:
                    difference = None
                    if out[1] == "png":
                        ours = decode_png(row.content)[0].astype(np.int16)
                        difference = int(np.abs(ours - source_raster(row.height, row.width, row.nChannels, row.data)).max())
                    out[2:] = int(row.height), int(row.width), int(row.nChannels), row.data, difference
                yield pd.DataFrame([out], columns=["file_path", "format", "height", "width", "channels", "data", "max_difference"]).astype(object)

    return files.join(read_photos(spark, root, glob), "file_path", "left").mapInPandas(compare, "file_path string, " + SOURCE_FIELDS)
