"""Interrupted syncs, and the change rows that table writes record beside a table."""

from __future__ import annotations

import os
from collections import Counter

from imagelake.operators.index_sync import create_index, list_versions, sync_index, version_path
from imagelake.operators.vector_index import collect_centroids
from imagelake.plans import feed
from imagelake.plans.common import corpus

FEED = ["file_path", "clip_embeddings", "id", "_change_type", "_commit_version", "_commit_timestamp"]


def entries(spark, index):
    return Counter((r.file_path, r.id) for r in index.entries(spark).select("file_path", "id").collect())


def test_sync_after_an_interrupted_one(spark, tables_dir, tmp_path):
    """A part of a version left behind is neither read nor in the way."""
    root = str(tmp_path / "index")
    start = corpus(spark, tables_dir)
    cells = collect_centroids(spark.read.parquet(os.path.join(tables_dir, "index_centroids.parquet")))
    create_index(spark, root, start, cells)
    start.limit(3).write.parquet(f"{version_path(root, 2)}/entries")
    changes = feed.feed(spark, tables_dir)
    synced = sync_index(spark, root, changes)
    assert list_versions(spark, root) == [1, 2]
    other = str(tmp_path / "other")
    create_index(spark, other, start, cells)
    assert entries(spark, synced) == entries(spark, sync_index(spark, other, changes))


def test_merge_records_its_changes(spark, tables_dir, tmp_path):
    base = str(tmp_path / "merged")
    merged = feed.merge_changes_into_table(spark, tables_dir, base)
    recorded = spark.read.parquet(f"{base}/_change_feed")
    assert sorted(recorded.columns) == sorted(FEED)
    before = {r.file_path for r in feed.embeddings(spark, tables_dir).collect()}
    after = {r.file_path for r in merged.collect()}
    kinds = {}
    for r in recorded.collect():
        kinds.setdefault(r._change_type, set()).add(r.file_path)
    assert kinds["insert"] == after - before
    assert kinds["delete"] == before - after
    assert kinds["update_postimage"] == kinds["update_preimage"] <= before & after
