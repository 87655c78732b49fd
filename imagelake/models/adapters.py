"""Adapters for real networks: CLIP image embeddings and Segment Anything masks.

Their libraries and weights are imported lazily in ``load`` on the worker, so
this module imports without them.  They follow the same protocol as the
stand-ins; a missing library or checkpoint raises at load time and fails the
job, as a model that cannot load should.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import ArrayType, FloatType

from imagelake.models.base import ImageModel
from imagelake.models.standins import MASKS_TYPE, pack_mask

# Run tags of the two published model trials.
CLIP_TAGS = {
    "model_name": "openai/clip-vit-base-patch32",
    "processor_name": "openai/clip-vit-base-patch32",
    "description": "CLIP model for generating image embeddings.",
    "source": "Hugging Face Transformers",
    "type": "image-embedding",
}
SAM_TAGS = {
    "model_name": "SAM (Segment Anything Model)",
    "checkpoint": "sam_vit_h_4b8939.pth",
    "description": "Segment Anything model for image segmentation.",
    "source": "Meta AI",
    "type": "image-segmentation",
}
CLIP_RUN_NAME = "OpenAI - CLIP"
SAM_RUN_NAME = "Meta - Segment Anything Model"


class ClipEncoder(ImageModel):
    """CLIP ViT-B/32 image features (512 floats, not normalised)."""

    name = "clip-vit-base-patch32"
    output_type = ArrayType(FloatType())
    tags = CLIP_TAGS

    def __init__(self, checkpoint: str = "openai/clip-vit-base-patch32", device: str | None = None):
        self.checkpoint = checkpoint
        self.device = device

    def load(self):
        import torch
        from transformers import CLIPModel, CLIPProcessor
        self._torch = torch
        self._device = self.device or ("cuda" if torch.cuda.is_available() else "cpu")
        self._model = CLIPModel.from_pretrained(self.checkpoint).to(self._device).eval()
        self._processor = CLIPProcessor.from_pretrained(self.checkpoint)

    def predict(self, images):
        inputs = self._processor(images=[np.asarray(i) for i in images], return_tensors="pt")
        inputs = {k: v.to(self._device) for k, v in inputs.items()}
        with self._torch.no_grad():
            feats = self._model.get_image_features(**inputs)
        return [row.astype(np.float32).tolist() for row in feats.cpu().numpy()]


class SamSegmenter(ImageModel):
    """Segment Anything (ViT-H) with no prompt; returns the masks it proposes."""

    name = "sam-vit-h"
    output_type = MASKS_TYPE
    tags = SAM_TAGS

    def __init__(self, checkpoint: str = "sam_vit_h_4b8939.pth", model_type: str = "vit_h",
                 device: str | None = None):
        self.checkpoint = checkpoint
        self.model_type = model_type
        self.device = device

    def load(self):
        import torch
        from segment_anything import SamPredictor, sam_model_registry
        device = self.device or ("cuda" if torch.cuda.is_available() else "cpu")
        model = sam_model_registry[self.model_type](checkpoint=self.checkpoint)
        model.to(device)
        self._predictor = SamPredictor(model)

    def predict(self, images):
        out = []
        for rgb in images:
            self._predictor.set_image(np.asarray(rgb))
            masks, _, _ = self._predictor.predict(point_coords=None, point_labels=None, box=None)
            h, w = masks.shape[1:]
            out.append([{"mask_id": i, "height": int(h), "width": int(w),
                         "area": int(m.sum()), "bits": pack_mask(m)} for i, m in enumerate(masks)])
        return out
