"""The model protocol used by the batch-inference operators.

A model is a small picklable object.  It is shipped to the Python workers with
the UDF, loaded once per worker process (``load``), and asked to predict on a
list of decoded RGB images at a time (``predict``).  ``output_type`` declares the
Spark type of one prediction, so no signature is inferred from a sample.
"""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql.types import DataType


class ImageModel:
    """Base class: subclasses set ``name``, ``output_type`` and ``tags`` and
    implement ``predict``; ``load`` fetches weights when there are any."""

    name: str = "model"
    output_type: DataType
    tags: dict[str, str] = {}

    def load(self) -> None:
        """Load weights.  Called once per worker; an exception fails the job."""

    def predict(self, images: list[np.ndarray]) -> list[Any]:
        """One output per input image, in order."""
        raise NotImplementedError

    def cache_key(self) -> str:
        """Identity of a loaded model in the worker's model cache."""
        return f"{type(self).__module__}.{type(self).__qualname__}:{self.name}"
