"""Image folder scans and listings.

``scan_images`` reads a folder tree with Spark's binary-file source, declaring
its fixed schema instead of inferring one.  ``scan_listing`` applies exactly the
same selection rule to a listing that is already in binary-file shape (for
example a saved scan, or an upstream file-notification table), so jobs can run
against either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from imagelake.functions.paths import file_uri, scan_rule

# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])

DEFAULT_GLOB = "*.jpg"


def _reader(spark: SparkSession, glob: str, recursive: bool):
    return (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true" if recursive else "false"))


def scan_images(spark: SparkSession, root: str, glob: str = DEFAULT_GLOB,
                recursive: bool = True, modified_after: str | None = None) -> DataFrame:
    """Every file under ``root`` whose name matches ``glob``, one row of
    ``path, modificationTime, length, content``.  Spark skips names starting
    with '_' or '.', and the scan drops empty files, as the listing rule does.
    ``modified_after`` (e.g. '2026-04-01T00:00:00', session time zone) filters
    at listing time, so older files' bytes are never read."""
    reader = _reader(spark, glob, recursive)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    return reader.load(root).where(F.col("length") > 0)


def list_images(spark: SparkSession, folder: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Files directly inside ``folder`` matching ``glob``: ``path, length``.

    The folder's own file glob is loaded, so subfolders are neither listed nor
    taken for partition directories.  Only two columns are selected, so the
    scan never reads file bytes."""
    pattern = folder.rstrip("/") + "/" + glob
    return (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(pattern)
            .where(F.col("length") > 0).select("path", "length"))


def scan_listing(listing: DataFrame, root: str, glob: str = DEFAULT_GLOB,
                 recursive: bool = True) -> DataFrame:
    """Apply the binary-file scan's selection rule to a listing DataFrame.

    A repeated listing row is kept as often as it appears, as a scan of
    overlapping folders would return it."""
    return listing.where(scan_rule("path", "length", root, glob, recursive))


def list_listing(listing: DataFrame, folder: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Non-recursive listing of one folder from a listing DataFrame; one row
    per distinct path, bytes never selected."""
    return (listing.where(scan_rule("path", "length", folder, glob, recursive=False))
            .select("path", "length").dropDuplicates(["path"]))


def with_file_path(df: DataFrame, source: str = "path", name: str = "file_path") -> DataFrame:
    """Attach the URI-form path used as the embedding table's primary key.

    After a real scan this equals ``input_file_name()``; it is computed from
    ``path`` so that it also works on listings and after a shuffle."""
    return df.withColumn(name, file_uri(source))


def with_row_id(df: DataFrame, name: str = "id", key: str | None = None) -> DataFrame:
    """A 64-bit row id.  Without ``key``: unique, with values that depend on
    partitioning.  With ``key``: ``xxhash64(key)``, repeatable across runs and
    restarts (distinct keys clash only with probability about n²/2⁶⁵, so the
    key itself stays the primary key)."""
    if key is not None:
        return df.withColumn(name, F.xxhash64(F.col(key)))
    return df.withColumn(name, F.monotonically_increasing_id())


RASTER_FIELDS = ("height", "width", "channels", "pixels", "error")

RASTER_TYPE = StructType([
    StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("channels", IntegerType()), StructField("pixels", BinaryType()),
    StructField("error", StringType()),
])


@F.pandas_udf(RASTER_TYPE)
def _bgr_to_rgb(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.DataFrame:
    out = []
    for hh, ww, cc, raw in zip(h, w, c, data):
        if hh is None or hh < 0 or raw is None or cc not in (1, 3, 4):
            out.append((None, None, None, None, "not a decodable image"))
            continue
        px = np.frombuffer(bytes(raw), dtype=np.uint8).reshape(int(hh), int(ww), int(cc))
        rgb = np.repeat(px, 3, axis=2) if cc == 1 else px[:, :, 2::-1]
        out.append((int(hh), int(ww), int(cc), np.ascontiguousarray(rgb).tobytes(), None))
    return pd.DataFrame(out, columns=list(RASTER_FIELDS))


def read_images(spark: SparkSession, root: str, glob: str = DEFAULT_GLOB,
                recursive: bool = True) -> DataFrame:
    """Decode image files with Spark's ``image`` source (JPEG, PNG and the other
    formats the JVM reads): ``path, height, width, channels, pixels, error``.

    The source stores pixels as BGR(A); they are reordered to RGB here, grey
    is copied to three channels and alpha dropped, as the bytes decoder does.
    A file the JVM cannot decode keeps its row with null raster and an error."""
    images = (spark.read.format("image").option("dropInvalid", "false")
              .option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true" if recursive else "false").load(root))
    img = F.col("image")
    decoded = images.select(img.origin.alias("path"),
                            _bgr_to_rgb(img.height, img.width, img.nChannels, img.data).alias("r"))
    return decoded.select("path", *[F.col(f"r.{f}").alias(f) for f in RASTER_FIELDS])
