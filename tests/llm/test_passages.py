"""Shared passages planted in made-up documents."""

from __future__ import annotations

import random

import numpy as np

from imagelake.llm.passages import SEED_WORDS, align, chains, shared_passages
from tests.llm.conftest import prose


def test_planted_passages(spark):
    rng = random.Random(7)
    line = prose(rng, 12)  # a short line that all documents hold
    texts, want = [], set()
    for n in range(30):
        passage = prose(rng, 60).split()
        changed = passage.copy()
        for at in rng.sample(range(5, 55), n % 6):
            changed[at] = "new"
        short = prose(rng, 40)
        first, second = 2 * n, 2 * n + 1
        texts += [(first, " ".join([prose(rng, rng.randint(0, 90)), line, *passage, short])),
                  (second, " ".join([prose(rng, rng.randint(0, 90)), short, *changed, line, prose(rng, 5)]))]
        want.add((second, first))
    rows = shared_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == want
    words = {i: t.split() for i, t in texts}
    for r in rows:
        assert r.similarity >= 0.8 and 50 <= r.end - r.start <= 75
        assert words[r.doc_id][r.start] == words[r.other_id][r.other_start]
        assert words[r.doc_id][r.end - 1] == words[r.other_id][r.other_end - 1]


def test_chain_follows_the_order():
    here, there = np.array([0, 4, 9, 14, 200, 204]), np.array([50, 54, 10, 65, 70, 74])
    found = chains(here, there)
    assert (0, 14, 50, 65) in found and (200, 204, 70, 74) in found and (9, 9, 10, 10) in found


def test_second_passage_in_the_same_order(spark):
    """A header and a footer that two made-up documents share around texts of their own."""
    rng = random.Random(3)
    header, footer = prose(rng, 60), prose(rng, 60)
    docs = spark.createDataFrame([(i, f"{header} {prose(rng, 100)} {footer}") for i in range(2)], "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.end, r.other_id) for r in shared_passages(docs).collect())
    assert got == [(1, 0, 60, 0), (1, 160, 220, 0)]


def test_words_changed_throughout(spark):
    """Made-up passages of 50 words and more with every seventh or eighth word changed."""
    rng = random.Random(4)
    texts = []
    for n in range(20):
        passage = prose(rng, 50 + n).split()
        changed = ["new" if at % (7 + n % 2) == 5 else word for at, word in enumerate(passage)]
        texts += [(2 * n, " ".join([prose(rng, 30), *passage, prose(rng, 30)])),
                  (2 * n + 1, " ".join([prose(rng, 50), *changed, prose(rng, 20)]))]
    rows = shared_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(2 * n + 1, 2 * n) for n in range(20)}


def test_parts_first_held_elsewhere(spark):
    """Made-up passages whose parts, and the joins between them, occur in other documents first."""
    rng = random.Random(6)
    halves, lines = prose(rng, 60), [prose(rng, 15) for _ in range(4)]
    texts = [" ".join(halves.split()[:30]), halves, halves,
             *(f"{a} {b}" for a, b in zip(lines, lines[1:])), " ".join(lines), " ".join(lines)]
    docs = spark.createDataFrame([(i, f"{prose(rng, 20)} {t} {prose(rng, 20)}") for i, t in enumerate(texts)], "doc_id long, text string")
    got = [(r.doc_id, r.start, r.end, r.other_id) for r in shared_passages(docs).collect()]
    assert sorted(got) == [(2, 20, 80, 1), (7, 20, 80, 6)]


def test_align():
    a, b = np.array([9, 1, 2, 3, 4, 5, 8]), np.array([7, 1, 2, 6, 4, 5, 8])
    assert align(a, b, (4, 5, 4, 5)) == (1, 7, 1, 7, 5 / 6)


def test_odd_rows(odd_docs, no_docs):
    rows, docs = odd_docs
    texts = dict(rows)
    got = {(r.doc_id, r.other_id) for r in shared_passages(docs).collect()}
    long = {i: t.lower().split() for i, t in texts.items() if t and len(t.split()) >= 50}
    copies = {(i, min(j for j in long if long[j][:50] == long[i][:50])) for i in long}
    assert got == {(i, j) for i, j in copies if i != j}
    assert shared_passages(no_docs).collect() == []
    assert SEED_WORDS == 5
