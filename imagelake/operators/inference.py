"""Batch model inference over image columns.

``apply_model`` is the one way models run: an iterator pandas UDF that loads the
model once per Python worker, decodes and predicts one model batch at a time, so
that a worker never holds more decoded images than that, and isolates failures per
row (a batch that throws is retried row by row).  It returns one output per input, in order, with the
error message of a failed row in a separate column.

The UDF is marked non-deterministic so that Catalyst evaluates it exactly once
per row even when its output is filtered on or used twice; filters on other
columns should therefore come before it.  A count over its input still prunes
it away, as it is a column expression.
"""

from __future__ import annotations

import hashlib
import time
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, FloatType, IntegerType,
                               StringType, StructField, StructType)

from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder, ThresholdSegmenter
from imagelake.operators.codecs import decode_image

DEFAULT_MODEL_BATCH = 32

# Loaded models of this Python worker process, by model identity.  Python
# workers are reused across tasks, so a model loads once per worker.
_LOADED: dict[str, ImageModel] = {}


def model_id(model: ImageModel) -> str:
    """Identity of a model and its settings (computed on the driver)."""
    return model.cache_key() + ":" + hashlib.sha1(cloudpickle.dumps(model)).hexdigest()


def loaded_model(model: ImageModel, key: str | None = None) -> ImageModel:
    key = key or model_id(model)
    cached = _LOADED.get(key)
    if cached is None:
        model.load()  # a load failure propagates and fails the task, hence the job
        _LOADED[key] = model
        cached = model
    return cached


def _describe(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def in_pieces(batches: Iterator[pd.Series], size: int) -> Iterator[pd.Series]:
    """Cut Arrow batches so that only ``size`` decoded images are in memory at once."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.iloc[start:start + size]


def decoded_rgb(content: bytes | None) -> np.ndarray:
    return decode_image(content)[0]


def run_model(model: ImageModel, contents: pd.Series | pd.DataFrame,
              decode: Callable = decoded_rgb) -> tuple[list[Any], list[str | None], list[float]]:
    """Outputs, errors and per-row seconds of one model batch.  ``decode`` turns a value
    of the column (a tuple if it is a struct) into an RGB array."""
    n = len(contents)
    if isinstance(contents, pd.DataFrame):
        contents = contents.itertuples(index=False, name=None)
    values: list[Any] = [None] * n
    errors: list[str | None] = [None] * n
    seconds = [0.0] * n
    images: dict[int, np.ndarray] = {}
    for i, raw in enumerate(contents):
        t0 = time.perf_counter()
        try:
            images[i] = decode(raw)
        except Exception as exc:  # any decoder failure is isolated to its row
            errors[i] = _describe(exc)
        seconds[i] = time.perf_counter() - t0

    def predict(rows: list[int]) -> None:
        t0 = time.perf_counter()
        try:
            outs = model.predict([images[i] for i in rows])
            if outs is None or len(outs) != len(rows):
                raise RuntimeError(f"model returned {0 if outs is None else len(outs)} outputs "
                                   f"for {len(rows)} inputs")
            for i, out in zip(rows, outs):
                values[i] = out
                errors[i] = "model returned no output" if out is None else None
        except Exception as exc:
            if len(rows) > 1:  # row by row, so one bad image cannot null out its batch
                for i in rows:
                    predict([i])
                return
            errors[rows[0]] = _describe(exc)
        for i in rows:
            seconds[i] += (time.perf_counter() - t0) / len(rows)

    if images:
        predict(list(images))
    return values, errors, seconds


def _normalise(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return value.tolist()
    return value


def model_udf(model: ImageModel, batch_size: int = DEFAULT_MODEL_BATCH, decode: Callable = decoded_rgb,
              with_timing: bool = False):
    """The pandas UDF behind ``apply_model``: bytes in, struct<value, error[, seconds]> out."""
    fields = [StructField("value", model.output_type), StructField("error", StringType())]
    if with_timing:
        fields.append(StructField("seconds", DoubleType()))
    result_type = StructType(fields)
    key = model_id(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = loaded_model(model, key)
        for at, contents in enumerate(in_pieces(batches, batch_size)):
            if with_timing and at == 0:
                run_model(m, contents, decode)  # warms the model up: its first call is slower
            values, errors, seconds = run_model(m, contents, decode)
            frame = {"value": [_normalise(v) for v in values], "error": errors}
            if with_timing:
                frame["seconds"] = seconds
            yield pd.DataFrame(frame)

    return F.pandas_udf(run, result_type).asNondeterministic()


def apply_model(df: DataFrame, model: ImageModel, column: str = "content", output: str = "value",
                error_column: str | None = "error", batch_size: int = DEFAULT_MODEL_BATCH,
                timing_column: str | None = None, decode: Callable = decoded_rgb) -> DataFrame:
    """Run ``model`` over ``column`` (encoded image bytes), adding ``output``
    (null when the row fails) and, if named, ``error_column`` and the per-row
    wall seconds in ``timing_column``."""
    udf = model_udf(model, batch_size, decode, with_timing=timing_column is not None)
    tmp = "__model_result"
    out = df.withColumn(tmp, udf(F.col(column)))
    cols = [c for c in df.columns if c != output] + [F.col(f"{tmp}.value").alias(output)]
    if error_column:
        cols.append(F.col(f"{tmp}.error").alias(error_column))
    if timing_column:
        cols.append(F.col(f"{tmp}.seconds").alias(timing_column))
    return out.select(*cols)


def embed_images(df: DataFrame, model: ImageModel | None = None, column: str = "content",
                 output: str = "clip_embeddings", error_column: str | None = None,
                 batch_size: int = DEFAULT_MODEL_BATCH) -> DataFrame:
    """Decode, preprocess (inside the model) and encode each image to one vector;
    null when the image cannot be decoded or the model fails on it."""
    return apply_model(df, model or GridMeanEncoder(), column, output, error_column, batch_size)


def segment_images(df: DataFrame, model: ImageModel | None = None, column: str = "content",
                   output: str = "masks", error_column: str | None = None,
                   batch_size: int = DEFAULT_MODEL_BATCH) -> DataFrame:
    """Unprompted masks per image (array of mask structs), null on failure."""
    return apply_model(df, model or ThresholdSegmenter(), column, output, error_column, batch_size)


def mask_rows(df: DataFrame, column: str = "masks", keep: list[str] | None = None) -> DataFrame:
    """One row per mask; an image without masks (failed) keeps one row of nulls."""
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    return df.select(*keep, F.explode_outer(column).alias("__mask")).select(
        *keep, "__mask.mask_id", "__mask.height", "__mask.width", "__mask.area")


RASTER_TYPE = StructType([
    StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("channels", IntegerType()), StructField("pixels", BinaryType()),
    StructField("error", StringType()),
])


@F.pandas_udf(RASTER_TYPE)
def _decode_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for contents in in_pieces(batches, DEFAULT_MODEL_BATCH):
        rows = []
        for raw in contents:
            try:
                rgb, channels = decode_image(raw)
                h, w, _ = rgb.shape
                rows.append((h, w, channels, rgb.tobytes(), None))
            except Exception as exc:
                rows.append((None, None, None, None, _describe(exc)))
        yield pd.DataFrame(rows, columns=["height", "width", "channels", "pixels", "error"])


def decode_images(df: DataFrame, column: str = "content") -> DataFrame:
    """Decode encoded bytes to an RGB raster: ``height, width, channels`` (as
    stored), ``pixels`` (row-major RGB) and ``error`` (null on success)."""
    tmp = "__raster"
    out = df.withColumn(tmp, _decode_udf.asNondeterministic()(F.col(column)))
    return out.select(*[c for c in df.columns if c != column],
                      *[F.col(f"{tmp}.{f}").alias(f) for f in ("height", "width", "channels",
                                                              "pixels", "error")])


# CLIP's published input settings: 224-pixel square, per-channel mean and std.
CLIP_SIZE = 224
CLIP_MEAN = (0.48145466, 0.4578275, 0.40821073)
CLIP_STD = (0.26862954, 0.26130258, 0.27577711)


def preprocess_raster(rgb: np.ndarray, size: int = CLIP_SIZE, mean=CLIP_MEAN,
                      std=CLIP_STD) -> np.ndarray:
    """Resize the shorter side to ``size`` (bilinear), centre-crop to a square,
    scale to [0, 1] and normalise per channel; channel-first float32."""
    h, w, _ = rgb.shape
    scale = size / min(h, w)
    nh, nw = max(size, round(h * scale)), max(size, round(w * scale))
    oy, ox = (nh - size) // 2, (nw - size) // 2
    # Only what the crop keeps is computed, and each of the image's rows is widened once.
    ys = (np.arange(oy, oy + size) + 0.5) / scale - 0.5
    xs = (np.arange(ox, ox + size) + 0.5) / scale - 0.5
    y0 = np.clip(np.floor(ys).astype(int), 0, h - 1)
    x0 = np.clip(np.floor(xs).astype(int), 0, w - 1)
    y1 = np.clip(y0 + 1, 0, h - 1)
    x1 = np.clip(x0 + 1, 0, w - 1)
    wy = np.clip(ys - y0, 0, 1)[:, None, None]
    wx = np.clip(xs - x0, 0, 1)[None, :, None]
    top = y0[0]
    px = rgb[top:y1[-1] + 1].astype(np.float64)
    wide = px[:, x0] * (1 - wx) + px[:, x1] * wx
    crop = (wide[y0 - top] * (1 - wy) + wide[y1 - top] * wy) / 255.0
    norm = (crop - np.asarray(mean)) / np.asarray(std)
    return norm.transpose(2, 0, 1).astype(np.float32)


def pack_tensor(tensor: np.ndarray) -> bytes:
    """A square float32 tensor (channel, row, column) without loss in a fraction of its
    bytes.  Neighbouring values differ little, so the differences along rows and columns
    are compressed, their high bytes apart from the low ones."""
    bits = np.ascontiguousarray(tensor, np.float32).view(np.int32)
    for axis in (1, 2):
        bits = np.diff(bits, axis=axis, prepend=np.int32(0))
    bits = bits << 1 ^ bits >> 31  # small numbers of either sign have empty high bytes
    return zlib.compress(bits.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpack_tensor(data: bytes, channels: int = 3) -> np.ndarray:
    """The tensor that ``pack_tensor`` packed."""
    parts = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    bits = np.ascontiguousarray(parts.T).view(np.uint32)
    size = round((bits.size / channels) ** 0.5)
    bits = (bits >> 1 ^ -(bits & 1)).view(np.int32).reshape(channels, size, size)
    for axis in (1, 2):
        bits = np.cumsum(bits, axis=axis, dtype=np.int32)
    return bits.view(np.float32)


def preprocess_images(df: DataFrame, column: str = "content", output: str = "tensor",
                      size: int = CLIP_SIZE, mean=CLIP_MEAN, std=CLIP_STD, packed: bool = False) -> DataFrame:
    """Decode each image and turn it into the model's fixed-size normalised
    input tensor, flattened channel-first (3·size·size floats); null on failure.
    ``packed`` tensors are binary, to be stored: ``unpack_tensor`` gives the same floats.
    In normal use this runs fused inside the model call instead."""

    @F.pandas_udf(BinaryType() if packed else ArrayType(FloatType()))
    def prep(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for contents in in_pieces(batches, DEFAULT_MODEL_BATCH):
            out = []
            for raw in contents:
                try:
                    tensor = preprocess_raster(decode_image(raw)[0], size, mean, std)
                    out.append(pack_tensor(tensor) if packed else tensor.reshape(-1))
                except Exception:
                    out.append(None)
            yield pd.Series(out, dtype=object)

    return df.withColumn(output, prep.asNondeterministic()(F.col(column)))
