"""Language mixtures on held-out table rows and on odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from imagelake.llm.languages import identify_languages, mixture
from imagelake.llm.texts import held_out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_accuracy(docs):
    found = identify_languages(docs, ~held_out("doc_id"))
    rows = found.join(docs.where(held_out("doc_id")), "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_text(spark, docs):
    """Half English, half German, made from two table rows."""
    halves = [docs.where((F.col("lang") == x) & (F.col("n_chars") > 1500)).orderBy("doc_id").first().text[:1500]
              for x in ("en", "de")]
    mixed = spark.createDataFrame([(-1, " ".join(halves), None), (-2, "123 !?", "en"), (-3, None, "en"), (-4, "", None)],
                                  "doc_id long, text string, lang string")
    found = identify_languages(docs.select("doc_id", "text", "lang").unionByName(mixed), F.col("doc_id") >= 0)
    rows = {r.doc_id: r for r in found.where("doc_id < 0").collect()}
    assert {x.lang for x in rows[-1].languages} == {"en", "de"}
    assert all(0.3 < x.share < 0.7 for x in rows[-1].languages)
    assert {(rows[i].lang_pred, rows[i].score) for i in (-2, -3, -4)} == {("und", 0.0)}


def test_mixture_finds_known_shares():
    rng = np.random.default_rng(3)
    table = rng.dirichlet(np.full(400, 0.2), 3).T
    drawn = rng.choice(400, 20_000, p=table @ [0.6, 0.3, 0.1])
    shares, _ = mixture(table + 1e-9, np.bincount(drawn, minlength=400), 200)
    assert np.abs(shares - [0.6, 0.3, 0.1]).max() < 0.03


def test_odd_rows(odd_docs, no_docs):
    rows, docs = odd_docs
    found = identify_languages(docs, F.lit(True))
    got = {r.doc_id: r.lang_pred for r in found.collect()}
    assert found.count() == len(rows)
    assert all((got[i] == "und") == (not any(map(str.isalpha, t or ""))) for i, t in rows)
    assert identify_languages(no_docs, F.lit(True)).collect() == []
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
