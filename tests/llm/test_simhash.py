"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from imagelake.llm import simhash


def plain_fingerprint(text, shingle=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """{index: smallest index reachable}, from all pairs."""
    found = list(range(len(prints)))

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= distance:
                low, high = sorted((root(i), root(j)))
                found[high] = low
    return [root(i) for i in range(len(prints))]


def test_documents(odd_docs):
    rows, docs = odd_docs
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 3, 2).collect()}
    texts = dict(rows)
    ids = sorted(texts)
    prints = [plain_fingerprint(texts[i]) for i in ids]
    roots = plain_components(prints, 2)
    assert got == {i: (f"{p:016x}", ids[r]) for i, p, r in zip(ids, prints, roots)}


def test_fingerprint_equals_spark_hash(spark):
    word = spark.sql("SELECT xxhash64('a b c') AS h").first().h
    assert simhash.fingerprint(b"A b\nC", 3) == word % 2**64


@pytest.mark.parametrize("bucket", [2048, 4])
def test_dense_fingerprints(spark, monkeypatch, bucket):
    """A crowd of fingerprints around a few centres, in whole and in cut buckets."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(1)
    prints = []
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints += [centre ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 5)))) for _ in range(25)]
    table = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)],
                                  "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: table)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table, 3, 2).collect()}
    assert got == dict(enumerate(plain_components(prints, 2)))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_masks_cover_every_pair(distance):
    masks = simhash.covering_masks(distance)
    rng = random.Random(2)
    for _ in range(2000):
        bits = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(not bits & m for m in masks)


def test_no_rows(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
