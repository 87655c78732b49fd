"""Approximate answers within their stated error, k-means, labels, classifier."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from imagelake.operators.kmeans import kmeans_from
from imagelake.operators.vector_index import Centroids, collect_centroids
from imagelake.plans import learn, scans, search
from imagelake.plans.common import corpus, table


def test_approx_knn_graph_recall(spark, tables_dir):
    exact = {}
    for r in search.knn_graph(spark, tables_dir).collect():
        exact.setdefault(r.file_path, set()).add(r.neighbor)
    approx = {}
    for r in search.approx_knn_graph(spark, tables_dir).collect():
        approx.setdefault(r.file_path, set()).add(r.neighbor)
        assert r.neighbor != r.file_path
    recall = np.mean([len(approx.get(k, set()) & v) / len(v) for k, v in exact.items()])
    assert recall >= 0.9


def test_approx_near_duplicates_are_true_and_mostly_found(spark, tables_dir):
    exact = {(r.file_path_a, r.file_path_b) for r in
             search.near_duplicate_pairs(spark, tables_dir).collect()}
    approx = {(r.file_path_a, r.file_path_b) for r in
              search.approx_near_duplicate_pairs(spark, tables_dir).collect()}
    assert approx <= exact
    assert len(approx) >= 0.95 * len(exact)


def test_approx_distinct_within_five_percent(spark, duck, tables_dir):
    from imagelake.plans import sql_parts as sql
    want = dict(duck.execute(f"""
        SELECT {sql.folder('path')}, count(DISTINCT content) FROM ({sql.SCANNED}) GROUP BY 1
        UNION ALL SELECT NULL, count(DISTINCT content) FROM ({sql.SCANNED})""").fetchall())
    for r in scans.approx_distinct_images(spark, tables_dir).collect():
        assert abs(r.distinct_contents - want[r.folder]) <= 0.05 * want[r.folder]


def test_recall_at_all_cells_is_one(spark, tables_dir):
    rows = {r.n_probe: r.recall_at_10 for r in search.index_recall_at_k(spark, tables_dir).collect()}
    assert rows[64] == 1.0
    assert rows[1] <= rows[4] <= rows[8] <= rows[16] <= rows[64]


def _lloyd(X, C, rounds=20):
    prev = None
    for _ in range(rounds):
        a = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1).argmin(1)
        C = C.copy()
        for c in range(len(C)):
            if (a == c).any():
                C[c] = X[a == c].mean(0)
        if prev is not None and (prev == a).all():
            break
        prev = a
    return C, np.bincount(a, minlength=len(C))


def test_kmeans_matches_plain_lloyd(spark, tables_dir):
    init = collect_centroids(table(spark, tables_dir, "index_centroids"))
    pts = np.array([r.clip_embeddings for r in corpus(spark, tables_dir).collect()], dtype=float)
    want_c, want_n = _lloyd(pts, init.vectors)
    got, counts, _ = kmeans_from(corpus(spark, tables_dir), "clip_embeddings", init)
    assert np.allclose(got.vectors, want_c, atol=1e-9)
    assert list(counts) == list(want_n)


def test_kmeans_keeps_empty_cells(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([0.2, 0.0],)], "v array<double>")
    init = Centroids(np.array([0, 1], dtype=np.int32), np.array([[0.0, 0.0], [100.0, 100.0]]))
    got, counts, _ = kmeans_from(df, "v", init)
    assert list(counts) == [2, 0]
    assert np.allclose(got.vectors[1], [100.0, 100.0]) and np.allclose(got.vectors[0], [0.1, 0.0])


def test_classifier_fits_the_labels(spark, tables_dir):
    pred = {r.file_path: r.predicted for r in learn.image_classifier(spark, tables_dir).collect()}
    truth = {r.file_path: r.label for r in learn.labelled_entries(spark, tables_dir).collect()}
    assert set(pred) == {r.file_path for r in corpus(spark, tables_dir).collect()}
    agree = sum(pred[k] == v for k, v in truth.items()) / len(truth)
    assert agree >= 0.8
    assert set(pred.values()) <= set(truth.values())


def test_label_normal_form_ignores_case_width_and_spaces(spark):
    from imagelake.operators.labels import clean_labels
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    # Made-up labelling acts for the test.
    rows = [("f", "  Forest ", t, "ann1"), ("f", "ＦＯＲＥＳＴ", t + dt.timedelta(1), "ann2"),
            ("f", "", t + dt.timedelta(2), "ann3"), ("f", None, t + dt.timedelta(3), "ann3")]
    df = spark.createDataFrame(rows, "file_path string, label string, labeled_at timestamp, labeled_by string")
    r = clean_labels(df).collect()[0]
    assert (r.label, r.acts, r.agree) == ("forest", 2, 2)


def test_duckdb_is_available_for_reference_sql():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]
