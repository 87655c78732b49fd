"""Pluggable models: the protocol, numpy stand-ins and lazy real-network adapters."""

from imagelake.models.adapters import (CLIP_RUN_NAME, CLIP_TAGS, SAM_RUN_NAME, SAM_TAGS,
                                       ClipEncoder, SamSegmenter)
from imagelake.models.base import ImageModel
from imagelake.models.standins import (MASK_TYPE, MASKS_TYPE, GridMeanEncoder,
                                       ThresholdSegmenter, band_edges, pack_mask)

__all__ = [
    "CLIP_RUN_NAME", "CLIP_TAGS", "ClipEncoder", "GridMeanEncoder", "ImageModel",
    "MASK_TYPE", "MASKS_TYPE", "SAM_RUN_NAME", "SAM_TAGS", "SamSegmenter",
    "ThresholdSegmenter", "band_edges", "pack_mask",
]
