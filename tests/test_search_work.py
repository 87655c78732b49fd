"""How much work and memory the scoring of one group takes, over made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from imagelake.operators import vector_index
from imagelake.operators.vector_index import _score_group, _unit_distances, exact_cost, exact_costs

COLUMNS = ["__q", "__e", "__cost"]


@pytest.fixture
def scored(monkeypatch):
    """The pairs that were scored one by one."""
    pairs = []

    def counted(*pair):
        pairs.append(pair)
        return exact_cost(*pair)

    monkeypatch.setattr(vector_index, "exact_cost", counted)
    return pairs


def vectors(n, seed, dim=16):
    return list(np.random.default_rng(seed).standard_normal((n, dim)))


def entries(values):
    return pd.DataFrame({"__e": [f"{i:05d}" for i in range(len(values))], "__ev": values})


def test_entries_beyond_the_known_bound_are_not_scored(scored):
    held = entries(vectors(500, 1))
    asked = pd.DataFrame({"__q": range(50), "__qv": vectors(50, 2), "__k": 10})
    search = _score_group("l2", "topk", None, [], COLUMNS)
    best = search(asked, held)
    bound = best.groupby("__q")["__cost"].nsmallest(3).groupby("__q").max()
    scored.clear()
    found = search(asked.assign(__tau=bound.to_numpy()), held)
    assert len(found) == len(scored) == 150
    merged = found.merge(best, on=COLUMNS)
    assert len(merged) == 150


def test_copies_are_scored_once_for_a_query_and_moment(scored):
    held = entries(vectors(1, 3) * 400).assign(__from=[0] * 200 + [9] * 200, __until=99)
    asked = pd.DataFrame({"__q": [7], "__qv": vectors(1, 4), "__k": 5, "__at": 10})
    found = _score_group("l2", "topk", None, [], COLUMNS)(asked, held.sample(frac=1, random_state=0))
    assert found["__e"].tolist() == [f"{i:05d}" for i in range(5)] and len(scored) == 1


def test_memory_of_a_full_group():
    held = entries(vectors(vector_index.ENTRY_BLOCK, 5))
    asked = pd.DataFrame({"__q": range(vector_index.QUERY_BLOCK), "__qv": vectors(vector_index.QUERY_BLOCK, 6)})
    tracemalloc.start()
    found = _score_group("l2", "range", 1.5, [], COLUMNS)(asked, held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    true = np.linalg.norm(np.stack(asked["__qv"])[:, None] - np.stack(held["__ev"])[None], axis=2) <= 1.5
    assert len(found) == true.sum() > 0


@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
@pytest.mark.parametrize("dim", [1, 7, 512])
def test_many_costs_are_those_of_single_pairs(metric, dim):
    held = np.stack(vectors(300, 7, dim)).astype(np.float32).astype(np.float64)
    asked = vectors(1, 8, dim)[0]
    assert exact_costs(metric, asked, held).tolist() == [exact_cost(metric, asked, e) for e in held]


def test_many_wanted_entries_are_not_scored_one_by_one(scored):
    held = entries(vectors(500, 9))
    found = _score_group("l2", "topk", None, [], COLUMNS)(pd.DataFrame({"__q": [1], "__qv": vectors(1, 10), "__k": 400}), held)
    assert len(found) == 400 and not scored


def test_memory_of_assigning_a_full_batch():
    batch = np.random.default_rng(11).standard_normal((10_000, 256))
    nearest = np.arange(len(batch)) % 100
    tracemalloc.start()
    found = _unit_distances(batch, batch[:100], nearest)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12e6
    units = batch / np.linalg.norm(batch, axis=1, keepdims=True)
    assert np.allclose(found, np.linalg.norm(units - batch[nearest], axis=1))
