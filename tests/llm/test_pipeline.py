"""The corpus pipeline end to end over small tables."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from imagelake.llm import decontamination


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "epoch"]
    rows = found.collect()
    texts = Counter(r.text for r in rows if r.epoch == 0)
    assert texts and max(texts.values()) == 1
    items = [r.text for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
    assert not any(item in text for item in items for text in texts)
    clean = docs.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("quality = 0")
    assert len({r.doc_id for r in clean.collect()} & {r.doc_id for r in rows}) <= 2


def test_odd_rows(spark, odd_docs, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for docs in (odd_docs[1].drop("epoch"), no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= 0


def test_leaks_are_found_with_all_documents(spark, monkeypatch):
    """The vectors that leaks are found by come from every document the stage gets."""
    folder, fitted, fit = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), [], decontamination.latent_terms
    monkeypatch.setattr(decontamination, "latent_terms", lambda texts: fitted.append(texts.count()) or fit(texts))
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.format_string("text %d", "id").alias("text"))
    assert dict(corpus_pipeline.STAGES)["benchmark decontamination"](spark, docs, folder).count() == 25_000
    assert fitted == [25_000]
