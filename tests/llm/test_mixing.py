"""Budgets on a small tree, and chosen documents against a plain running sum."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from imagelake.llm import mixing
from imagelake.llm.mixing import leaf_budgets, mix

A, B = ("a", "x"), ("a", "y")
C, D = ("b", "x"), ("b", "y")


def test_shortages_go_to_siblings_first():
    tokens = {A: 10, B: 1000, C: 1000, D: 1000}
    assert leaf_budgets(tokens, {}, 400, 1) == {A: 10, B: 190, C: 100, D: 100}


def test_then_to_the_parents_siblings():
    tokens = {A: 10, B: 20, C: 1000, D: 1000}
    assert leaf_budgets(tokens, {("b", "y"): 3}, 430, 1) == {A: 10, B: 20, C: 100, D: 300}


def test_epochs_zero_weights_and_too_large_budgets():
    tokens = {A: 10, B: 20, C: 30, D: 5}
    assert leaf_budgets(tokens, {D: 0}, 10_000, 3) == {A: 30, B: 60, C: 90, D: 0}
    assert leaf_budgets({}, {}, 5, 1) == {}


@pytest.mark.parametrize("size", [4096, 7])
def test_prefix_of_a_seeded_order(spark, monkeypatch, size):
    monkeypatch.setattr(mixing, "RANGE", size)
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice("ab"), rng.choice(["x", "y", None])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = {("a",): 3.0, ("a", "x"): 2.0}
    got = mix(docs, ["lang", "source"], weights, budget=7000, epochs=3, seed=9).collect()
    tokens = defaultdict(int)
    for _, t, *path in rows:
        tokens[tuple(path)] += len(t.split())
    planned = leaf_budgets(tokens, weights, 7000, 3)
    spent, latest = Counter(), {}
    for r in got:
        spent[r.lang, r.source] += len(r.text.split())
        latest[r.doc_id] = max(latest.get(r.doc_id, 0), r.epoch)
    assert all(0 <= spent[p] - planned[p] < 30 for p in planned)
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got) == sum(e + 1 for e in latest.values())
    # The last epoch of each leaf is a prefix of its seeded order.
    for path in planned:
        whole = int(planned[path] // tokens[path])
        at = {r.doc_id: (r.at, str(r.doc_id)) for r in docs.select(
            "doc_id", F.xxhash64(F.lit(9), F.lit(whole), F.col("doc_id").cast("string")).alias("at")).collect()}
        leaf = [i for i, _, *p in rows if tuple(p) == path]
        taken = {i for i in leaf if latest.get(i, -1) == whole}
        assert taken == set(sorted(leaf, key=at.get)[:len(taken)])


def test_whole_supply_is_taken_once(odd_docs, no_docs):
    rows, docs = odd_docs
    docs = docs.withColumn("epoch", F.lit("old"))
    got = mix(docs, ["lang", "source"], {}, epochs=1)
    assert Counter(r.doc_id for r in got.collect()) == Counter(i for i, _ in rows)
    assert set(got.columns) == set(docs.columns)
    assert mix(no_docs, ["lang", F.lit("x")], {}).collect() == []
