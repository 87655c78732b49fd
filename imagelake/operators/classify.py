"""Downstream classification of images from their embeddings (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_classifier(train: DataFrame, vector: str = "clip_embeddings", label: str = "label",
                     reg_param: float = 1e-4, max_iter: int = 200) -> PipelineModel:
    """Multinomial logistic regression on the embedding vector."""
    data = train.select(array_to_vector(F.col(vector).cast("array<double>")).alias("features"),
                        F.col(label).alias("label_text"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label_index",
                            stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index",
                            predictionCol="prediction_index", family="multinomial",
                            regParam=reg_param, maxIter=max_iter)
    indexer_model = indexer.fit(data)
    to_text = IndexToString(inputCol="prediction_index", outputCol="predicted",
                            labels=indexer_model.labels)
    return Pipeline(stages=[indexer_model, lr, to_text]).fit(data)


def predict(model: PipelineModel, df: DataFrame, vector: str = "clip_embeddings",
            keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    feats = df.select(*keep, array_to_vector(F.col(vector).cast("array<double>")).alias("features"),
                      F.lit(None).cast("string").alias("label_text"))
    # The indexer stage only reads labels while fitting; at prediction time
    # the label column may be null, so skip it and run the rest.
    out = feats
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out.select(*keep, "predicted")
