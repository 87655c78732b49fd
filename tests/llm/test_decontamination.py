"""Benchmark items in documents: copies, paraphrases and clean texts, all made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from imagelake.llm import decontamination
from imagelake.llm.decontamination import (COMMON, TERMS, _hashed_words, _places, _terms, common_words, find_leaks, latent_terms,
                                           most_common, shared_words)
from tests.llm.conftest import prose


def plain_common(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(best[j] + 1 if x == y else max(best[j + 1], new[j]))
        best = new
    return best[-1]


def test_common_words():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices(range(8), k=rng.randint(1, 30)) for _ in range(2))
        assert common_words(_places(a), len(a), b).bit_count() == plain_common(a, b)


def test_most_common_words():
    """Never less than the words in common, and none for other texts, so that few need comparing in order."""
    rng = random.Random(3)
    items = [rng.choices(range(40), k=rng.randint(1, 30)) for _ in range(50)]
    text = rng.choices(range(80), k=500)
    low = np.array([rng.randint(0, 450) for _ in items])
    high = low + np.array([rng.randint(0, 50) for _ in items])
    numbers = np.arange(len(items))
    most = most_common(_hashed_words(items), numbers, np.array(text), low, high)
    assert most.tolist() == [sum(w in item for w in text[a:b]) for item, a, b in zip(items, low, high)]
    assert all(m >= plain_common(item, text[a:b]) for m, item, a, b in zip(most, items, low, high))
    assert not most_common(_hashed_words(items), numbers, np.array(text) + 100, low, high).any()


def test_shared_words():
    """Never less than the words in common in order; a word that a text repeats counts only as often as the item holds it."""
    rng = random.Random(5)
    items = [rng.choices(range(40), k=rng.randint(1, 30)) for _ in range(600)]
    text = rng.choices(range(50), k=500)
    low = np.array([rng.randint(0, 450) for _ in items])
    high = low + np.array([rng.randint(0, 50) for _ in items])
    ends = np.cumsum([len(i) for i in items])
    shared = shared_words(np.array(text), low, high, np.concatenate(items), ends - [len(i) for i in items], ends)
    assert shared.tolist() == [(Counter(item) & Counter(text[a:b])).total() for item, a, b in zip(items, low, high)]
    assert all(s >= plain_common(item, text[a:b]) for s, item, a, b in zip(shared, items, low, high))
    repeated, item, whole = np.full(30, 7), np.arange(10), (np.array([0]), np.array([30]), np.array([0]), np.array([10]))
    assert most_common(_hashed_words([item.tolist()]), np.array([0]), repeated, *whole[:2]).tolist() == [30]
    assert shared_words(repeated, *whole[:2], item, *whole[2:]).tolist() == [1]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark")]


def test_copies_and_paraphrases(spark, tables):
    docs, items = tables
    rng = random.Random(2)
    texts = [r.text for r in items.orderBy("item_id").collect()]
    host = docs.where("n_chars > 1500").orderBy("doc_id").first().text[:1500]
    planted = []
    for i, text in enumerate(texts):
        words = re.sub("[a-z]", lambda m: m[0].upper(), text).replace(".", " !").split(" ")
        for at in rng.sample(range(len(words) * 3 // 4), len(words) // 8):
            words[at] = "changed"
        planted.append((100_000 + i, f"{host} {' '.join(words)} {host}"))
    found = find_leaks(docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string")), items)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    exact = {(r.doc_id, r.item_id) for r in docs.join(
        items.select("item_id", F.col("text").alias("item")), F.expr("contains(text, item)")).collect()}
    assert exact and exact <= got
    ids = [r.item_id for r in items.orderBy("item_id").collect()]
    caught = [(100_000 + k, i) in got for k, i in enumerate(ids)]
    assert sum(caught) >= 0.9 * len(caught)
    assert len({d for d, _ in got if d < 100_000} - {d for d, _ in exact}) <= 0.002 * docs.count()


def test_short_items_at_every_offset(spark, tables):
    """Copies of short made-up items, each between the words of a document."""
    docs = tables[0].select("doc_id", "text")
    words = docs.where("n_chars > 3000").orderBy("doc_id").first().text.split()
    other = docs.where("n_chars > 3000").orderBy(F.desc("doc_id")).first().text.split()
    items = [(n, " ".join(other[7 * n:8 * n])) for n in (3, 5, 8, 9, 13, 15, 17, 21, 31)]
    planted = [(100_000 + 100 * n + k, " ".join([*words[:40 + k], text, *words[40 + k:120]])) for n, text in items for k in range(8)]
    found = find_leaks(docs.unionByName(spark.createDataFrame(planted, "doc_id long, text string")),
                       spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.where("doc_id >= 100000").collect()}
    assert {(i, (i - 100_000) // 100) for i, _ in planted} <= got


@pytest.mark.parametrize("others", [0, 2, 7, 12])
def test_small_tables(spark, others):
    """A copy of a made-up item among few short documents, or alone."""
    rng = random.Random(8)
    item = prose(rng, 40)
    docs = [(0, f"{prose(rng, 20)} {item} {prose(rng, 20)}")] + [(i + 1, prose(rng, 80)) for i in range(others)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.overlap) for r in found.collect()] == [(0, 5, 1.0)]


def test_odd_rows(spark, odd_docs, no_docs):
    rows, docs = odd_docs
    odd = spark.createDataFrame([(1, rows[5][1]), (1, rows[5][1]), (None, rows[6][1]), (2, None), (3, ""), (4, " .")],
                                "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, odd).collect()}
    texts = dict(rows)
    assert {(i, 1) for i, t in texts.items() if t and rows[5][1].lower() in t.lower()} <= got
    assert {i for _, i in got} <= {1, None}
    assert find_leaks(no_docs, odd).collect() == []
    assert find_leaks(docs, odd.limit(0)).collect() == []


def test_latent_vectors_come_from_all_documents(spark, monkeypatch):
    """Also from those of a large table."""
    fitted = []

    def counted(texts):
        fitted.append(texts.count())
        return latent_terms(texts)

    monkeypatch.setattr(decontamination, "latent_terms", counted)
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.format_string("words of text %d", "id").alias("text"))
    item = spark.createDataFrame([(1, "words of text 24999")], "item_id long, text string")
    assert (24_999, 1) in {(r.doc_id, r.item_id) for r in find_leaks(docs, item).collect()}
    assert fitted == [25_000]


def test_latent_directions_are_those_of_the_passages(spark):
    """Products of latent vectors are those of a singular value decomposition in memory."""
    rng = random.Random(4)
    texts = [prose(rng, 100) for _ in range(60)]
    latent = latent_terms(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = np.zeros((len(texts), TERMS))
    for first, hashes, at in _terms(pa.array(texts)):
        for row, (a, b) in enumerate(zip(at, at[1:])):
            np.add.at(counts[first + row], (hashes[a:b] % np.uint64(TERMS)).astype(int), 1)
    weighted = counts * np.log((len(texts) + 1) / ((counts > 0).sum(0) + 1))
    left = np.linalg.svd(weighted, full_matrices=False)[0][:, COMMON:]
    ours = counts @ latent
    assert np.allclose(ours @ ours.T, len(texts) * left @ left.T, atol=1e-2)
