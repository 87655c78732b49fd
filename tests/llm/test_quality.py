"""Quality scores on held-out labels and on odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from imagelake.llm.quality import _sample, fit, quality_scores
from imagelake.llm.texts import held_out


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality_scores(docs, labels, ~held_out("doc_id"))
    assert found.count() == docs.count()
    rows = found.join(labels.where(held_out("doc_id")), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.98
    assert np.mean([1 - r.predicted for r in rows if r.quality == 0]) > 0.9
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.97


def test_labels_outside_the_condition_change_nothing(spark, odd_docs):
    rows, docs = odd_docs
    labels = [(i, i % 2) for i, _ in rows if i % 3]
    flipped = [(i, q if i < 30 else 1 - q) for i, q in labels]
    scores = [sorted(map(tuple, quality_scores(
        docs, spark.createDataFrame(x, "doc_id long, quality int"), F.col("doc_id") < 30).collect()))
        for x in (labels, flipped)]
    assert scores[0] == scores[1]
    assert len(scores[0]) == len(rows)
    assert all(0 <= s <= 1 and p == (s >= 0.3) for _, s, p in scores[0])


def test_no_labels_and_no_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = spark.createDataFrame([(None, 1), (1, None), (2, 1), (2, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(odd_docs[1], none, F.lit(True)).collect()} == {0.5}
    assert quality_scores(odd_docs[1], odd, F.lit(True)).count() == len(odd_docs[0])
    assert quality_scores(no_docs, none, F.lit(True)).collect() == []


@pytest.mark.parametrize("text", [None, "the same text in all rows"])
def test_sample_is_bounded_and_shuffles_no_text(spark, text, tmp_path):
    """Of equal texts and of a repeated id no more rows are taken than asked for."""
    docs = spark.range(5000).select(F.greatest("id", F.lit(1000)).alias("doc_id"), F.lit(text).cast("string").alias("text"))
    classes = docs.select("doc_id").distinct().withColumn("class", (F.col("doc_id") % 2).cast("int"))
    found = _sample(docs, classes, 500)
    assert {c: 400 < len(x) < 600 for c, x in found.items()} == {0: True, 1: True}


def test_texts_stay_where_they_are_read(spark, tmp_path, monkeypatch):
    """The plan of the pass over the texts moves ids and measures only."""
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "docs"))
    plans = []
    whole = type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), whole(df))[1])
    classes = docs.select("doc_id", F.lit(1).alias("class"))
    assert len(_sample(spark.read.parquet(str(tmp_path / "docs")), classes, 100)[1]) == 50
    below = plans[0][plans[0].index("MapInArrow"):]
    assert "BroadcastHashJoin" in below and "hashpartitioning" not in below


def test_fit_without_negatives():
    """Good texts against a mixture of good and bad ones, told apart by the first measure."""
    rng = np.random.default_rng(4)
    good, bad = rng.normal(0, 1, (2000, 3)), rng.normal([4, 0, 0], 1, (600, 3))
    model = fit(good, np.concatenate([rng.normal(0, 1, (1400, 3)), bad]), prior=0.7)
    assert model.score(good).mean() > 0.85
    assert model.score(bad).mean() < 0.2
