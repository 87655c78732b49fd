"""Small tables with odd rows for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and blank texts, copies, near copies, a
    long text, a repeated row, and columns named like the operators' own."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += texts[:8] + [t + " extra" for t in texts[8:16]] + [t.upper() for t in texts[16:20]]
    texts += ["", " \n\t", None, None, "...", "a", "a b", "A  b", prose(rng, 30_000), "ß é 中文 \x00 x"]
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    rows.append(rows[3])
    return [(r[0], r[1]) for r in rows], spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS key", "'x' AS kept", "2 AS node", "3 AS part", "4 AS n_tokens")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
