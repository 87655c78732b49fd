"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from imagelake.llm import ranking
from imagelake.llm.ranking import rank_documents


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in found]


def expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    weigh = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            scores.append((-sum(weigh[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0}
    return out


@pytest.mark.parametrize("cells", [1 << 22, 1 << 12])
def test_against_scoring_everything(spark, monkeypatch, cells):
    monkeypatch.setattr(ranking, "CELLS", cells)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 4))) for _ in range(300)]
    draw = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, draw(rng.randint(0, 60))) for i in range(900)]
    docs += [(900 + i, docs[7][1].upper()) for i in range(60)] + [(1000, None), (1001, "..."), (1002, draw(40_000)), (-5, docs[7][1]), (None, docs[7][1])]
    items = [(i, draw(rng.randint(1, 30))) for i in range(30)] + [(30, docs[7][1]), (31, ""), (32, "unheardof"), (33, None), (34, draw(3000))]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank", "3 AS item_id").repartition(3),
                           spark.createDataFrame(items + items[:2], "item_id long, text string").selectExpr("*", "4 AS doc_id"))
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, items, 10))


def test_blocks_of_queries_and_empty_tables(spark, monkeypatch, no_docs, odd_docs):
    monkeypatch.setattr(ranking, "QUERY_BYTES", 1000)
    rows, docs = odd_docs
    items = [(f"item {i}", t) for i, (_, t) in enumerate(rows[:6])]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = rank_documents(docs, table, k=3)
    assert {(r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()} == expected(rows, items, 3)
    assert rank_documents(no_docs, table).collect() == []
    assert rank_documents(docs, table.limit(0)).collect() == []


def test_blocks_are_left_out():
    """Summaries spare most of the work when topics differ, and lose no answer."""
    import numpy as np
    rng = np.random.default_rng(2)
    topic = rng.integers(0, 8, 2048)
    added = np.where(rng.random((2048, 160)) < np.where(np.arange(160) // 20 == topic[:, None], 0.4, 0.02), 1000, 0).astype(np.float32)
    weights = np.zeros((160, 8))
    for query in range(8):
        weights[query * 20:query * 20 + 12, query] = 5
    scorer = ranking.Scorer(weights, 1, 1, 10)
    ids = np.arange(2048)
    whole = scorer.best(ids, added)
    least = np.array([whole[2][whole[0] == q].min() for q in range(8)])
    wanted = scorer.candidates(added, least)
    assert all((a == b).all() for a, b in zip(whole, scorer.best(ids, added, wanted)))
    assert wanted.mean() < 0.25
