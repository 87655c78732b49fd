"""Batch inference: one output per input, failures isolated, batching-independent."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder
from imagelake.operators import inference
from imagelake.operators.codecs import encode_png, encode_ppm
from imagelake.operators.inference import (apply_model, decode_images, mask_rows, preprocess_images,
                                           segment_images, unpack_tensor)


def _images():
    """Small made-up images and broken inputs, built for the test."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(12):
        h, w = 8 + i % 3, 9 + (i % 4)
        px = rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)
        data = encode_png(px, i % 5) if i % 2 else encode_ppm(px)
        rows.append((f"img{i:02d}", data))
    rows += [("junk", b"not an image"), ("empty", b""), ("cut", encode_png(
        rng.integers(0, 256, size=(8, 8, 3), dtype=np.uint8))[:30]), ("null", None)]
    return rows


@pytest.fixture(scope="module")
def images(spark):
    return spark.createDataFrame(_images(), "path string, content binary")


class WideImageFails(GridMeanEncoder):
    """Throws for the whole batch whenever an image is 12 pixels wide."""

    def predict(self, images):
        if any(img.shape[1] == 12 for img in images):
            raise RuntimeError("cannot handle width 12")
        return super().predict(images)


class DropsOneOutput(GridMeanEncoder):
    """Returns one output too few for batches of more than one image."""

    def predict(self, images):
        out = super().predict(images)
        return out[:-1] if len(images) > 1 else out


class CannotLoad(GridMeanEncoder):
    def load(self):
        raise RuntimeError("weights missing")


def _collect(df, col="value"):
    return {r["path"]: (r[col], r["error"]) for r in df.collect()}


def test_one_output_per_input_and_errors_exactly_when_null(spark, images):
    out = _collect(apply_model(images, GridMeanEncoder(), "content", "value", "error"))
    assert len(out) == images.count()
    for path, (value, error) in out.items():
        assert (value is None) == (error is not None)
    assert {p for p, (v, _) in out.items() if v is None} == {"junk", "empty", "cut", "null"}
    assert all(len(v) == 48 for v, _ in out.values() if v is not None)


def test_a_throwing_batch_is_retried_row_by_row(spark, images):
    base = _collect(apply_model(images, GridMeanEncoder(), "content", "value", "error"))
    flaky = _collect(apply_model(images, WideImageFails(), "content", "value", "error",
                                 batch_size=64))
    failed = {p for p, (v, _) in flaky.items() if v is None}
    wide = {p for p, (v, _) in base.items() if v is not None} - {
        p for p, (v, _) in flaky.items() if v is not None}
    assert wide and all("width 12" in flaky[p][1] for p in wide)
    for p, (v, _) in flaky.items():
        if p not in failed:
            assert v == base[p][0]


def test_wrong_output_count_falls_back_to_single_rows(spark, images):
    base = _collect(apply_model(images, GridMeanEncoder(), "content", "value", "error"))
    short = _collect(apply_model(images, DropsOneOutput(), "content", "value", "error"))
    assert short == base


@pytest.mark.parametrize("batch_size,partitions", [(1, 1), (3, 2), (64, 5)])
def test_result_does_not_depend_on_batching(spark, images, batch_size, partitions):
    base = _collect(apply_model(images, GridMeanEncoder(), "content", "value", "error"))
    other = _collect(apply_model(images.repartition(partitions), GridMeanEncoder(), "content",
                                 "value", "error", batch_size=batch_size))
    assert {p: v for p, (v, _) in other.items()} == {p: v for p, (v, _) in base.items()}


def test_a_model_that_cannot_load_fails_the_job(spark, images):
    with pytest.raises(Exception, match="weights missing"):
        apply_model(images, CannotLoad(), "content", "value", "error").collect()


def test_model_runs_once_per_row_under_a_filter(spark, images):
    calls = spark.sparkContext.accumulator(0)

    class Counting(GridMeanEncoder):
        def predict(self, imgs):
            calls.add(len(imgs))
            return super().predict(imgs)

    out = apply_model(images, Counting(), "content", "value", "error")
    kept = out.where(F.col("value").isNotNull() & (F.size("value") == 48)).collect()
    assert len(kept) == 12 and calls.value == 12


def test_count_prunes_the_model(spark, images):
    plan = apply_model(images, GridMeanEncoder(), "content", "value", "error").select(
        "path")._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" not in plan and "pandas" not in plan.lower()


def test_decode_rasters(spark, images):
    rows = {r["path"]: r for r in decode_images(images).collect()}
    for path, data in _images():
        r = rows[path]
        if path.startswith("img"):
            assert r["error"] is None and len(r["pixels"]) == 3 * r["height"] * r["width"]
            assert r["channels"] == 3
        else:
            assert r["pixels"] is None and r["height"] is None and r["error"]


def test_mask_rows_keep_failed_images_once(spark, images):
    masks = segment_images(images)
    rows = mask_rows(masks, "masks", ["path"]).collect()
    per_path = {}
    for r in rows:
        per_path.setdefault(r["path"], []).append(r["mask_id"])
    assert all(sorted(v) == [0, 1, 2] for p, v in per_path.items() if p.startswith("img"))
    assert all(v == [None] for p, v in per_path.items() if not p.startswith("img"))


def test_declared_output_type(spark, images):
    out = apply_model(images, GridMeanEncoder(), "content", "value", "error")
    assert out.schema["value"].dataType == ArrayType(FloatType())


def test_model_protocol_defaults():
    m = ImageModel()
    m.load()
    with pytest.raises(NotImplementedError):
        m.predict([])


def test_one_model_batch_of_images_is_decoded_at_a_time(monkeypatch):
    waiting = []

    class CountsImages(GridMeanEncoder):
        def predict(self, images):
            assert len(waiting) == len(images) <= 4
            waiting.clear()
            return super().predict(images)

    def decoded(raw):
        waiting.append(raw)
        return np.zeros((8, 8, 3), np.uint8), 3

    monkeypatch.setattr(inference, "decode_image", decoded)
    run = inference.model_udf(CountsImages(), batch_size=4).func
    frames = list(run(iter([pd.Series([b"x"] * 10), pd.Series([b"x"] * 3)])))
    assert [len(f) for f in frames] == [4, 4, 2, 3]
    assert all(f["error"].isna().all() for f in frames)


def test_packed_tensors_hold_the_same_floats_in_less_space(spark, images):
    px = np.add.outer(np.arange(20), 3 * np.arange(30))[:, :, None] + np.array([0, 40, 90])
    smooth = spark.createDataFrame([("smooth", encode_png(px.astype(np.uint8)))], "path string, content binary")
    rows = images.union(smooth)
    plain = {r.path: r.tensor for r in preprocess_images(rows).collect()}
    packed = {r.path: r.tensor for r in preprocess_images(rows, packed=True).collect()}
    assert {p for p, t in packed.items() if t is None} == {"junk", "empty", "cut", "null"}
    for path, tensor in packed.items():
        assert (tensor is None and plain[path] is None) or unpack_tensor(tensor).reshape(-1).tolist() == plain[path]
    assert len(packed["smooth"]) < 3 * 224 * 224 * 4 / 5
