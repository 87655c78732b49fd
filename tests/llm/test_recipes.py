"""Exact duplicates against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from imagelake.llm.recipes import LEAST, MOST, chunks, cuts, exact_duplicates


@pytest.mark.parametrize("bits", [64, 3])
def test_documents(odd_docs, bits):
    """With 3-bit fingerprints nearly all chunks share theirs."""
    rows, docs = odd_docs
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    got = exact_duplicates(docs, fingerprint_bits=bits)
    assert sorted(map(tuple, got.collect())) == want
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (1, "b")], "doc_id long, text string")
    got = sorted(map(tuple, exact_duplicates(docs).drop("text_sha256").collect()), key=str)
    assert got == sorted([(None, None, 2, True)] * 2 + [(None, 1, 2, False), (1, 1, 2, True)], key=str)


def test_no_rows(no_docs):
    assert exact_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("text", [b"a" * 300_000, bytes(range(256)) * 900, b"", b"x" * LEAST])
def test_chunks_join_to_the_text(text):
    import pyarrow as pa
    before = b"other text before it " * 100
    whole, parts = list(chunks(pa.array([before, text], pa.binary())))[1]
    assert bytes(whole) == text == b"".join(parts)
    assert all(LEAST <= len(p) <= MOST for p in parts[:-1])
    data = np.frombuffer(text, np.uint8)
    assert np.diff(next(cuts(data, np.array([0, len(data)])))).tolist() == [len(p) for p in parts]
