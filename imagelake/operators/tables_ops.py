"""Table-shaped steps of the embedding pipeline: the embedding table itself,
repeatable samples for model trials, and distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.models.base import ImageModel
from imagelake.operators.inference import embed_images


def embedding_table(df: DataFrame, model: ImageModel, key: str = "file_path",
                    output: str = "clip_embeddings", column: str = "content",
                    id_column: str = "id") -> DataFrame:
    """``key, output, id``: one vector per input row (null when the image
    fails), the bytes dropped, and a unique 64-bit row id."""
    embedded = embed_images(df.select(key, column), model, column=column, output=output)
    return embedded.select(key, output).withColumn(id_column, F.monotonically_increasing_id())


def sample_inputs(df: DataFrame, n: int = 1, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows as a model-trial input.  With ``order_by`` the
    sample is repeatable (a per-partition top-n, then a merge of n rows each)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by)).limit(n)


def distinct_keys(df: DataFrame, key: str = "file_path") -> DataFrame:
    """Distinct values of ``key`` (a null key is one value)."""
    return df.select(key).distinct()
