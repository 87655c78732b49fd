"""Spelling variants against a comparison of all words with all."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pytest

from imagelake.llm.spellings import near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows: list[tuple], slip: int | None) -> dict:
    counts = collections.Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if slip and h % slip == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += len(run) >= 7
    words = {w: n for w, n in counts.items() if n >= 2}
    out, forms = {}, {}
    for w, n in words.items():
        near = [v for v in words if one_apart(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * n else None
        out[w] = [forms[w], n, len(near), words[best] if forms[w] else None]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].insert(1, root)
    return out


@pytest.mark.parametrize("slip", [None, 3])
def test_against_all_pairs(spark, slip):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcé", k=rng.randint(6, 10))) for _ in range(40)]
    texts = []
    for i in range(300):  # made-up words, some with a letter changed, added or left out
        words = []
        for w in rng.choices(base, weights=[1000 // (j + 1) ** 2 + 1 for j in range(40)], k=12):
            at = rng.randrange(len(w))
            words.append(rng.choices([w, w[:at] + w[at + 1:], w[:at] + "b" + w[at:], w[:at] + "a" + w[at + 1:], w.upper()], [20, 1, 1, 1, 1])[0])
        texts.append(rng.choice([" ", ", ", "1", "-"]).join(words))
    texts += ["", None, "x" * 5000, "x" * 5000, "aaaaaaa aaaaaaa aaaaaaaa aaaaaaaa", "ÿÿÿÿÿÿÀ ÿÿÿÿÿÿÀ", "short", "A\u0300bcdefgh"]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS word", "1 AS n", "'y' AS near")
    found = spelling_variants(docs, slip=slip).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found} == expected(rows, slip)
    assert sum(r.form is not None for r in found) > 20


def test_every_pair_is_found(spark):
    """All words over two letters: every gram is as frequent as others, so ties abound."""
    rng = random.Random(9)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(4, 9))) for _ in range(400)})
    found = near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()
    assert {(r.word, r.near) for r in found} == {(a, b) for a in words for b in words if one_apart(a, b)}
    assert len(found) == len(set(found))


def test_no_documents(spark, no_docs):
    assert spelling_variants(no_docs).collect() == []
