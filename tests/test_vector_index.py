"""The cell index kernel against brute force, with duplicates, ties and hot cells."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from imagelake.operators import vector_index as vi
from imagelake.operators.index_build import KeyFault, build_index, search_index


def _data(n=120, dim=8, seed=7):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, size=(5, dim))
    X = centres[rng.integers(0, 5, n)] + rng.normal(0, 1, size=(n, dim))
    X[::4] *= 0.2                            # a dense, hot region
    X[10] = X[11] = X[12]                    # identical vectors under different keys
    X[20] = 0                                # a zero vector
    keys = [f"k/{i:03d}" if i % 3 else f"j/{i:03d}" for i in range(n)]
    return keys, X.astype(np.float32)


def _entries(spark, keys, X):
    pdf = pd.DataFrame({"file_path": keys, "id": np.arange(len(keys), dtype="int64"),
                        "clip_embeddings": [list(map(float, x)) for x in X]})
    return spark.createDataFrame(pdf, "file_path string, id bigint, clip_embeddings array<float>")


def _brute(metric, q, X, keys, k, skip=None, prefix=None):
    out = []
    for key, x in zip(keys, X):
        if key == skip or (prefix is not None and not key.startswith(prefix)):
            continue
        e = x.astype(np.float64)
        if metric == "cosine" and not e.any():
            continue
        out.append((vi.exact_cost(metric, q.astype(np.float64), e), key))
    return sorted(out)[:k]


@pytest.fixture(scope="module")
def setup(spark, tmp_path_factory):
    keys, X = _data()
    ent = _entries(spark, keys, X)
    cents = vi.choose_pivots(ent, "clip_embeddings", "file_path", n=6)
    index = vi.write_index(ent, cents, str(tmp_path_factory.mktemp("idx")) + "/v1")
    return keys, X, ent, index


@pytest.fixture()
def tiny_blocks(monkeypatch):
    """Split every cell into many small groups, as hot cells would be."""
    monkeypatch.setattr(vi, "ENTRY_BLOCK", 5)
    monkeypatch.setattr(vi, "QUERY_BLOCK", 3)


def _queries(spark, X, n=25, seed=3):
    rng = np.random.default_rng(seed)
    Q = X[rng.integers(0, len(X), n)] + rng.normal(0, 0.5, size=(n, X.shape[1])).astype(np.float32)
    Q[0] = X[10]                              # ties among identical entries
    pdf = pd.DataFrame({"qid": np.arange(n, dtype="int64"), "v": [list(map(float, q)) for q in Q],
                        "k": [(i % 4) * 7 + 1 for i in range(n)],
                        "prefix": [None if i % 3 else "k/" for i in range(n)]})
    return Q, spark.createDataFrame(pdf, "qid bigint, v array<float>, k int, prefix string")


@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
def test_exact_search_equals_brute_force(spark, setup, tiny_blocks, metric):
    keys, X, _, index = setup
    Q, q = _queries(spark, X)
    got = vi.search(index, q, query_key="qid", query_vector="v", k="k", metric=metric,
                    prefix="prefix", exact=True).collect()
    by = {}
    for r in got:
        by.setdefault(r.qid, []).append((r["rank"], r.cost, r.file_path))
    pdf = q.toPandas()
    for i, row in pdf.iterrows():
        want = _brute(metric, Q[i], X, keys, int(row.k), prefix=row.prefix)
        have = sorted(by.get(row.qid, []))
        assert [h[2] for h in have] == [w[1] for w in want]
        assert [h[0] for h in have] == list(range(1, len(want) + 1))
        assert all(math.isclose(h[1], w[0], rel_tol=0, abs_tol=1e-12) for h, w in zip(have, want))


def test_probing_every_cell_equals_exact(spark, setup):
    keys, X, _, index = setup
    _, q = _queries(spark, X)
    n_cells = len(index.centroids.cells)
    approx = vi.search(index, q, query_key="qid", query_vector="v", k=10, exact=False,
                       n_probe=n_cells).collect()
    exact = vi.search(index, q, query_key="qid", query_vector="v", k=10, exact=True).collect()
    norm = lambda rows: sorted((r.qid, r["rank"], r.file_path, r.cost) for r in rows)
    assert norm(approx) == norm(exact)


def test_graph_excludes_self_and_keeps_identical_neighbours(spark, setup, tiny_blocks):
    keys, X, _, index = setup
    q = index.entries(spark).select("file_path", "clip_embeddings")
    got = vi.search(index, q, query_key="file_path", query_vector="clip_embeddings", k=200,
                    exclude_self="file_path", result_key="neighbor").collect()
    by = {}
    for r in got:
        by.setdefault(r.file_path, []).append((r["rank"], r.neighbor, r.cost))
    for i, key in enumerate(keys):
        want = _brute("l2", X[i], X, keys, 200, skip=key)
        assert [n for _, n, _ in sorted(by[key])] == [w[1] for w in want]
    assert by["k/010"][0][2] == 0.0 and by["k/010"][0][1] in ("k/011", "j/012")


@pytest.mark.parametrize("radius", [0.0, 1.5, 4.0])
def test_range_pairs_equal_brute_force(spark, setup, tiny_blocks, radius):
    keys, X, _, index = setup
    got = sorted((r.file_path_a, r.file_path_b) for r in vi.range_pairs(index, radius).collect())
    want = sorted((min(a, b), max(a, b)) for i, a in enumerate(keys) for j, b in enumerate(keys)
                  if i < j and vi.exact_cost("l2", X[i].astype(float), X[j].astype(float)) <= radius)
    assert got == want


def test_approximate_pairs_are_true_pairs(spark, setup):
    keys, X, _, index = setup
    exact = {(r.file_path_a, r.file_path_b) for r in vi.range_pairs(index, 2.0).collect()}
    approx = {(r.file_path_a, r.file_path_b)
              for r in vi.range_pairs(index, 2.0, exact=False, n_probe=1).collect()}
    assert approx <= exact


def test_nearest_cell_ties_go_to_the_lower_cell(spark):
    cents = vi.Centroids(np.array([0, 1, 2], dtype=np.int32),
                         np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 5.0]]))
    df = spark.createDataFrame([([0.0, 0.0],), ([0.9, 0.1],)], "v array<float>")
    rows = vi.assign_cells(df, "v", cents).collect()
    assert [r.cell for r in rows] == [0, 0]
    probes = vi.nearest_cells(df, "v", cents, 2).collect()
    assert probes[0].probe_cells == [0, 1]


def test_binary_metadata_is_refused(spark, tmp_path):
    df = spark.createDataFrame([("a", [1.0], b"x")], "file_path string, clip_embeddings array<float>, id binary")
    cents = vi.Centroids(np.array([0], dtype=np.int32), np.array([[0.0]]))
    with pytest.raises(ValueError, match="binary"):
        vi.write_index(df, cents, str(tmp_path / "idx"))


def test_build_index_enforces_keys_and_counts_skipped_rows(spark, tmp_path):
    from imagelake.operators.index_build import KeyFault, build_index
    ok = spark.createDataFrame(
        [("a", [1.0, 0.0], 1), ("b", [0.0, 1.0], 2), ("c", None, 3), ("d", [1.0], 4),
         ("e", [float("nan"), 1.0], 5)], "file_path string, clip_embeddings array<float>, id bigint")
    report = build_index(ok, str(tmp_path / "ok"), dim=2, n_cells=2)
    assert report.skipped == {"null_vector": 1, "bad_dimension": 1, "bad_element": 1}
    assert sorted(r.file_path for r in report.index.entries(spark).collect()) == ["a", "b"]
    dup = ok.unionByName(ok.limit(1))
    with pytest.raises(KeyFault):
        build_index(dup, str(tmp_path / "dup"), dim=2)


def test_knn_search_one_call(spark, setup):
    from imagelake.operators.index_build import knn_search
    keys, X, ent, _ = setup
    _, q = _queries(spark, X)
    got = knn_search(ent, q.select(q.qid.alias("request_id"), q.v.alias("query_vector")), 3)
    assert got.columns == ["request_id", "rank", "file_path", "cost"]
    assert got.groupBy("request_id").count().where("count <> 3").count() == 0


def test_index_jobs_run_with_arrow_conversion_off(spark, setup, tmp_path):
    """Centroids and per-cell figures built on the driver must reach the JVM
    whatever the session's Arrow setting (it is off by default)."""
    keys, X, ent, _ = setup
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        cents = vi.choose_pivots(ent, "clip_embeddings", "file_path", n=4)
        index = vi.write_index(ent, cents, str(tmp_path / "v1"))
        _, q = _queries(spark, X)
        got = vi.search(index, q, query_key="qid", query_vector="v", k="k").collect()
    finally:
        spark.conf.set(key, before)
    assert len(got) == sum(min(r["k"], len(keys)) for r in q.collect())


def test_search_index_returns_metadata_and_matches_brute_force_over_all_cells(spark, setup):
    from imagelake.operators.index_build import search_index
    keys, X, _, index = setup
    Q, q = _queries(spark, X)
    ids = {key: i for i, key in enumerate(keys)}
    got = search_index(index, q, "k", n_probe=len(index.centroids.cells), query_key="qid",
                       query_vector="v", metadata=("id",))
    assert got.columns == ["qid", "rank", "file_path", "cost", "id"]
    rows = got.collect()
    assert all(r.id == ids[r.file_path] for r in rows)
    by_q = {}
    for r in rows:
        by_q.setdefault(r.qid, []).append((r["rank"], r.file_path, r.cost))
    for i, qr in enumerate(q.collect()):
        want = _brute("l2", Q[i], X, keys, qr["k"])
        have = sorted(by_q.get(qr.qid, []))
        assert [key for _, key, _ in have] == [key for _, key in want]
        assert [c for _, _, c in have] == pytest.approx([c for c, _ in want])


def test_keys_and_metadata_of_any_type(spark, tmp_path, tiny_blocks):
    """Numbers as keys, tied by value and not as text; ranges of metadata cut the search
    before ranking, and cells outside them are left out."""
    keys, X = _data()
    rows = [(i, k, float(i % 7) if i % 5 else None, [float(v) for v in x]) for i, (k, x) in enumerate(zip(keys, X))]
    table = spark.createDataFrame(rows, "id long, file_path string, age double, clip_embeddings array<float>")
    built = build_index(table, str(tmp_path / "v1"), "id", dim=8, n_cells=6, metadata=("id", "file_path", "age")).index
    index = vi.open_index(spark, built.path)
    assert (index.key, index.metadata) == ("id", ("file_path", "age"))
    queries = spark.createDataFrame([(i, rows[i][3]) for i in (0, 10, 20, 55)], "request_id int, query_vector array<float>")
    for low, high in ((None, None), (2.0, None), (None, 1.0), (3.0, 3.0), (9.0, None)):
        some = index.filtered(spark, age=(low, high))
        assert (low or 0) < 9 or not len(some.stats)
        found = vi.search(some, queries, query_key="request_id", query_vector="query_vector", k=6, payload=("file_path", "age"))
        got = {(r.request_id, r["rank"]): (r.id, r.file_path, r.age) for r in found.collect()}
        for i in (0, 10, 20, 55):
            fits = [r for r in rows if r[2] is not None and (low is None or r[2] >= low) and (high is None or r[2] <= high)]
            best = sorted(fits, key=lambda r: (vi.exact_cost("l2", X[i].astype(np.float64), X[r[0]].astype(np.float64)), r[0]))[:6]
            assert [got.get((i, n + 1)) for n in range(len(best))] == [r[:3] for r in best]
        assert len(got) == 4 * min(6, len(fits))
    found = search_index(index, queries, 3, 2, metadata=("file_path",)).collect()
    assert found[0].asDict().keys() == {"request_id", "rank", "id", "cost", "file_path"}
    with pytest.raises(ValueError):
        index.filtered(spark, size=(1, None))
    with pytest.raises(KeyFault):
        build_index(table.union(table.limit(1)), str(tmp_path / "v2"), "id", dim=8)
