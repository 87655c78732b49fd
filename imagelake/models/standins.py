"""Deterministic numpy stand-ins for the embedding and segmentation models.

They exercise the whole pipeline (decode, batching, failure isolation, output
types, tables) with outputs that can be checked exactly.  They say nothing about
the quality of a real network.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import (ArrayType, BinaryType, FloatType, IntegerType,
                               LongType, StructField, StructType)

from imagelake.models.base import ImageModel

MASK_TYPE = StructType([
    StructField("mask_id", IntegerType(), False),
    StructField("height", IntegerType(), False),
    StructField("width", IntegerType(), False),
    StructField("area", LongType(), False),
    StructField("bits", BinaryType(), False),
])

MASKS_TYPE = ArrayType(MASK_TYPE)


def band_edges(n: int, bands: int) -> list[tuple[int, int]]:
    """Split 0..n into ``bands`` half-open bands [floor(i·n/b), floor((i+1)·n/b))."""
    return [((i * n) // bands, ((i + 1) * n) // bands) for i in range(bands)]


class GridMeanEncoder(ImageModel):
    """Mean of each colour channel over a ``grid`` × ``grid`` raster of bands,
    divided by 255: ``grid·grid·3`` float values in band row-major, channel
    R, G, B order (48 values for the default 4 × 4 grid).  With ``length``, they are
    repeated to that many values, the length of another model's vectors."""

    name = "grid-mean-encoder"
    output_type = ArrayType(FloatType())

    def __init__(self, grid: int = 4, length: int | None = None):
        self.grid = grid
        self.length = length or grid * grid * 3
        self.tags = {"model_name": f"grid-mean-{grid}x{grid}",
                     "description": "Per-band channel means; a stand-in image encoder.",
                     "source": "imagelake", "type": "image-embedding"}

    @property
    def dimension(self) -> int:
        return self.length

    def embed(self, rgb: np.ndarray) -> np.ndarray:
        h, w, _ = rgb.shape
        px = rgb.astype(np.float64)
        out = np.empty((self.grid, self.grid, 3), dtype=np.float64)
        for i, (r0, r1) in enumerate(band_edges(h, self.grid)):
            for j, (c0, c1) in enumerate(band_edges(w, self.grid)):
                block = px[r0:r1, c0:c1, :]
                if block.size == 0:
                    raise ValueError(f"image of {h}x{w} is too small for a {self.grid}x{self.grid} grid")
                out[i, j] = block.reshape(-1, 3).mean(axis=0)
        return (out.reshape(-1) / 255.0).astype(np.float32)

    def predict(self, images):
        return [np.resize(self.embed(img), self.length).tolist() for img in images]


def pack_mask(mask: np.ndarray) -> bytes:
    """Row-major bits, eight pixels per byte, first pixel in the highest bit."""
    return np.packbits(mask.reshape(-1).astype(np.uint8), bitorder="big").tobytes()


class ThresholdSegmenter(ImageModel):
    """Unprompted masks: mask ``i`` holds the pixels whose R+G+B is at least
    ``thresholds[i]``.  Output follows ``MASKS_TYPE``, ordered by mask_id."""

    name = "threshold-segmenter"
    output_type = MASKS_TYPE

    def __init__(self, thresholds: tuple[int, ...] = (256, 384, 512)):
        self.thresholds = tuple(thresholds)
        self.tags = {"model_name": "threshold-segmenter",
                     "description": "Brightness-threshold masks; a stand-in segmenter.",
                     "source": "imagelake", "type": "image-segmentation"}

    def segment(self, rgb: np.ndarray) -> list[dict]:
        h, w, _ = rgb.shape
        total = rgb.astype(np.int32).sum(axis=2)
        masks = []
        for mask_id, t in enumerate(self.thresholds):
            m = total >= t
            masks.append({"mask_id": mask_id, "height": int(h), "width": int(w),
                          "area": int(m.sum()), "bits": pack_mask(m)})
        return masks

    def predict(self, images):
        return [self.segment(img) for img in images]
