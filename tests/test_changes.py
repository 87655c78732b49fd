"""Change-feed laws: order independence, diff round trip, idempotent sync."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from imagelake.operators.index_sync import create_index, open_version, sync_index
from imagelake.operators.vector_index import Centroids
from imagelake.plans.common import corpus
from imagelake.plans.feed import feed
from imagelake.operators.vector_index import collect_centroids
from imagelake.plans.common import table

FEED_SCHEMA = ("file_path string, clip_embeddings array<float>, id bigint, _change_type string, "
               "_commit_version bigint, _commit_timestamp timestamp")


def _ts(v):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=v)


def _row(key, vec, id_, kind, version):
    return (key, vec, id_, kind, version, _ts(version))


def _rows_of(df, cols=("file_path", "clip_embeddings", "id", "_change_type")):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in (r[c] for c in cols))
                  for r in df.collect())


@pytest.fixture(scope="module")
def small_feed(spark):
    # Made-up feed rows for the test: late arrivals, repeats, delete-then-insert.
    rows = [
        _row("a", [1.0, 0.0], 1, "insert", 1), _row("a", [1.0, 0.0], 1, "update_preimage", 2),
        _row("a", [2.0, 0.0], 1, "update_postimage", 2), _row("b", [0.0, 1.0], 2, "insert", 1),
        _row("b", [0.0, 1.0], 2, "delete", 3), _row("b", [0.0, 5.0], 2, "update_postimage", 2),
        _row("c", [3.0, 3.0], 3, "delete", 4), _row("c", [4.0, 4.0], 7, "insert", 5),
        _row("d", [1.0, 1.0], 4, "update_postimage", 6), _row("d", [9.0, 9.0], 4, "delete", 6),
    ]
    rows = rows + rows[:3]                    # exact repeats
    return rows


def test_sync_is_idempotent_and_split_independent(spark, tables_dir, tmp_path):
    cents = collect_centroids(table(spark, tables_dir, "index_centroids"))
    changes = feed(spark, tables_dir)
    whole = str(tmp_path / "whole")
    create_index(spark, whole, corpus(spark, tables_dir), cents)
    once = sync_index(spark, whole, changes)
    twice = sync_index(spark, whole, changes)
    rows = lambda ix: _rows_of(ix.entries(spark), ("file_path", "id", "cell", "clip_embeddings"))
    assert rows(once) == rows(twice)
    parts = str(tmp_path / "parts")
    create_index(spark, parts, corpus(spark, tables_dir), cents)
    split = changes.withColumn("__p", F.pmod(F.xxhash64("file_path", "_commit_version", "id"), F.lit(3)))
    for p in (2, 0, 1):                       # newer and older changes arrive in any order
        sync_index(spark, parts, split.where(F.col("__p") == p).drop("__p"))
    assert rows(open_version(spark, parts)) == rows(once)


def test_a_late_older_update_cannot_revive_a_deleted_key(spark, tmp_path):
    root = str(tmp_path / "ix")
    cents = Centroids(__import__("numpy").array([0], dtype="int32"),
                      __import__("numpy").zeros((1, 512)))
    start = spark.createDataFrame([("a", [0.5] * 512, 1)],
                                  "file_path string, clip_embeddings array<float>, id bigint")
    create_index(spark, root, start, cents)
    sync_index(spark, root, spark.createDataFrame([_row("a", [0.5] * 512, 1, "delete", 9)],
                                                  FEED_SCHEMA))
    late = sync_index(spark, root, spark.createDataFrame(
        [_row("a", [0.7] * 512, 1, "update_postimage", 5)], FEED_SCHEMA))
    assert late.entries(spark).count() == 0


def test_sync_rewrites_only_touched_cells_and_compacts(spark, tmp_path, monkeypatch):
    import os

    import numpy as np

    from imagelake.operators import index_sync
    from imagelake.operators.index_sync import version_path
    monkeypatch.setattr(index_sync, "MAX_HOMES", 3)
    root = str(tmp_path / "ix")
    corners = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0], [10.0, 10.0]])
    cents = Centroids(np.arange(4, dtype="int32"), corners)
    state = {"k0": [1.0, 1.0], "k1": [2.0, 1.0], "k2": [9.0, 1.0], "k3": [9.0, 2.0],
             "k4": [1.0, 9.0], "k5": [2.0, 9.0], "k6": [9.0, 9.0], "k7": [8.0, 9.0]}
    ids = {k: i for i, k in enumerate(sorted(state))}
    start = spark.createDataFrame([(k, v, ids[k]) for k, v in state.items()],
                                  "file_path string, clip_embeddings array<float>, id bigint")
    create_index(spark, root, start, cents)

    def cell_of(v):
        return int(np.argmin(((corners - np.array(v)) ** 2).sum(axis=1)))

    def check(ix):
        got = {r.file_path: (list(r.clip_embeddings), r.cell) for r in ix.entries(spark).collect()}
        assert got == {k: (v, cell_of(v)) for k, v in state.items()}

    def own_cells(v):
        folder = os.path.join(version_path(root, v), "entries")
        return sorted(int(d.split("=")[1]) for d in os.listdir(folder) if d.startswith("cell="))

    # k0 moves from cell 0 to cell 1: only those two cells are rewritten.
    state["k0"] = [9.5, 0.5]
    ix = sync_index(spark, root, spark.createDataFrame(
        [_row("k0", state["k0"], ids["k0"], "update_postimage", 2)], FEED_SCHEMA), dim=2)
    check(ix)
    assert own_cells(2) == [0, 1]
    assert ix.homes == {0: version_path(root, 2), 1: version_path(root, 2),
                        2: version_path(root, 1), 3: version_path(root, 1)}
    # Deleting k4 touches cell 2 only; a replay of the first change touches nothing.
    del state["k4"]
    ix = sync_index(spark, root, spark.createDataFrame(
        [_row("k4", [1.0, 9.0], ids["k4"], "delete", 3),
         _row("k0", [9.5, 0.5], ids["k0"], "update_postimage", 2)], FEED_SCHEMA), dim=2)
    check(ix)
    assert own_cells(3) == [2]
    assert len(set(ix.homes.values())) == 3
    # Three homes reached the limit: the next sync rewrites every cell.
    state["k8"] = [9.0, 8.0]
    ix = sync_index(spark, root, spark.createDataFrame(
        [_row("k8", state["k8"], 8, "insert", 4)], FEED_SCHEMA), dim=2)
    check(ix)
    assert own_cells(4) == [0, 1, 2, 3]
    assert set(ix.homes.values()) == {version_path(root, 4)}
    assert ix.cell_counts() == {0: 1, 1: 3, 2: 1, 3: 3}
