"""Removed bytes against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from imagelake.llm import substrings
from imagelake.llm.substrings import remove_repeated
from tests.llm.conftest import prose


def plain(rows, length=50):
    texts = {i: (t or "").encode() for i, t in rows}
    first, out = {}, []
    for i in sorted(texts):
        text = texts[i]
        gone, strings = bytearray(len(text)), [text[k:k + length] for k in range(len(text) - length + 1)]
        for k, s in enumerate(strings):
            if first.setdefault(s, i) < i:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    got = remove_repeated(docs.repartition(5))
    assert sorted(map(tuple, got.drop("kept").collect())) == plain([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("shard", [1 << 20, 100])
def test_overlapping_repeats(spark, monkeypatch, shard):
    """Texts put together from a few pieces, cut and changed at random places."""
    monkeypatch.setattr(substrings, "SHARD", shard)
    rng = random.Random(11)
    pieces = [prose(rng, 40) for _ in range(4)] + ["ab" * 90, "z" * 130, "ß" * 40]
    rows = []
    for i in range(150):
        text = ""
        for piece in rng.choices(pieces, k=rng.randint(0, 4)):
            a = rng.randint(0, len(piece) // 2)
            text += piece[a:a + rng.randint(20, 200)] + rng.choice(["", "", " x "])
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, remove_repeated(docs).drop("kept").collect())) == plain(rows)


def test_common_line_in_bounded_shards(spark, monkeypatch):
    """A line that all documents hold, each between other words."""
    search = substrings.repeated_starts

    def bounded(docs, texts, length):
        assert sum(map(len, texts)) <= 2 * 4000 + 2 * length
        return search(docs, texts, length)

    monkeypatch.setattr(substrings, "SHARD", 4000)
    monkeypatch.setattr(substrings, "repeated_starts", bounded)
    rng = random.Random(12)
    line = prose(rng, 40)[:70]
    rows = [(i, f"{prose(rng, 20)} {line} {prose(rng, 20)}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, remove_repeated(docs).drop("kept").collect())) == plain(rows)


def test_odd_rows(odd_docs, no_docs):
    rows, docs = odd_docs
    rows = [r for r in rows if len(r[1] or "") < 50_000]
    docs = docs.where(F.length(F.coalesce("text", F.lit(""))) < 50_000)
    got = sorted(map(tuple, remove_repeated(docs).drop("kept").collect()))
    assert len(got) == len(rows) and sorted(set(got)) == plain(rows)
    blank = remove_repeated(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(blank) == len(rows) and not any(r.n_removed for r in blank)
    assert remove_repeated(no_docs).collect() == []
