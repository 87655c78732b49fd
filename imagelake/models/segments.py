"""Segments of an image embedded one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from imagelake.models.base import ImageModel
from imagelake.models.standins import GridMeanEncoder


def mask_box(mask: dict) -> tuple[int, int, int, int] | None:
    """Left column, top row, width and height of the smallest rectangle that holds a
    mask, null if the mask is empty."""
    height, width = mask["height"], mask["width"]
    bits = np.unpackbits(np.frombuffer(mask["bits"], np.uint8), count=height * width).reshape(height, width)
    rows, columns = np.flatnonzero(bits.any(1)), np.flatnonzero(bits.any(0))
    if not len(rows):
        return None
    return int(columns[0]), int(rows[0]), int(columns[-1] - columns[0] + 1), int(rows[-1] - rows[0] + 1)


class RegionGridEncoder(GridMeanEncoder):
    """The grid encoder for many rectangles of one image: running sums over the image
    give the mean of any band at once.  A band without pixels gives 0."""

    def embed_regions(self, rgb: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        sums = np.zeros((rgb.shape[0] + 1, rgb.shape[1] + 1, 3), np.int64)
        sums[1:, 1:] = rgb.cumsum(0, dtype=np.int64).cumsum(1)
        x, y, width, height = np.asarray(boxes).T
        steps = np.arange(self.grid + 1)
        rows = y[:, None] + steps * height[:, None] // self.grid
        columns = x[:, None] + steps * width[:, None] // self.grid
        corners = sums[rows[:, :, None], columns[:, None, :]]
        totals = corners[:, 1:, 1:] - corners[:, :-1, 1:] - corners[:, 1:, :-1] + corners[:, :-1, :-1]
        pixels = np.diff(rows)[:, :, None] * np.diff(columns)[:, None, :]
        return (totals / np.maximum(pixels, 1)[..., None] / 255.0).reshape(len(boxes), -1).astype(np.float32)


class SegmentEncoder(ImageModel):
    """Runs a segmenter and embeds the rectangle around each mask that isn't empty.
    Encoders with ``embed_regions`` get the image and all rectangles at once, others the
    cut-out images."""

    name = "segment-encoder"
    output_type = ArrayType(StructType([
        *[StructField(c, IntegerType()) for c in ("mask_id", "x", "y", "width", "height")],
        StructField("embedding", ArrayType(FloatType()))]))

    def __init__(self, segmenter: ImageModel, encoder: ImageModel):
        self.segmenter, self.encoder = segmenter, encoder

    def load(self) -> None:
        self.segmenter.load()
        self.encoder.load()

    def predict(self, images):
        return [self._segments(image, masks) for image, masks in zip(images, self.segmenter.predict(images))]

    def _segments(self, rgb: np.ndarray, masks: list[dict]) -> list[dict]:
        found = [(mask["mask_id"], box) for mask in masks if (box := mask_box(mask))]
        if not found:
            return []
        if hasattr(self.encoder, "embed_regions"):
            vectors = self.encoder.embed_regions(rgb, np.array([box for _, box in found])).tolist()
        else:
            vectors = self.encoder.predict([rgb[y:y + h, x:x + w] for _, (x, y, w, h) in found])
        return [dict(zip(("mask_id", "x", "y", "width", "height", "embedding"), (mask_id, *box, vector)))
                for (mask_id, box), vector in zip(found, vectors)]
