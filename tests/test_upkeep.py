"""The embedding table with its own changes, and the jobs that keep it and the index up to date."""

from __future__ import annotations

import numpy as np
import pytest

from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.codecs import decode_image
from imagelake.operators.embedding_table import SCHEMA, create_table, open_table, sync_from_table, with_free_ids
from imagelake.operators.index_sync import list_versions
from imagelake.plans import sql_parts as sql
from imagelake.plans import upkeep


def rows_of(df):
    return sorted((r.file_path, r.id, tuple(r.clip_embeddings or ())) for r in df.collect())


def test_commits(spark, tmp_path):
    """Only the parts of changed keys are written anew, and the changes add up to the rows."""
    start = [(f"k{i}", [float(i)], i) for i in range(300)] + [("k1", None, 900)]
    table = create_table(spark.createDataFrame(start, SCHEMA), str(tmp_path / "t"), n_parts=16)
    homes = table._homes()
    new = spark.createDataFrame([("k1", [5.0], 1), ("new", None, 1000)], SCHEMA)
    assert table.commit(new, spark.createDataFrame([("k2",), ("unknown",)], "file_path string")) == 2
    kept = [r for r in start if r[0] not in ("k1", "k2")]
    assert rows_of(table.rows()) == sorted((k, i, tuple(v or ())) for k, v, i in [*kept, ("k1", [5.0], 1), ("new", None, 1000)])
    assert sum(home != homes[p] for p, home in table._homes().items()) <= 4
    changes = sorted((r._change_type, r.file_path, r.id, r._commit_version) for r in table.changes().collect())
    assert changes == [("delete", "k2", 2, 2), ("insert", "new", 1000, 2), ("update_postimage", "k1", 1, 2),
                       ("update_preimage", "k1", 1, 2), ("update_preimage", "k1", 900, 2)]
    assert table.commit(new.limit(0)) is None and table.changes(2).isEmpty()
    assert table.commit(new.limit(0), table.rows().select("file_path")) == 3 and table.rows().isEmpty()
    with pytest.raises(FileExistsError):
        create_table(new, table.root)


def test_free_ids(spark):
    rows = spark.createDataFrame([(f"k{i}",) for i in range(50)], "file_path string")
    first = {r.file_path: r.id for r in with_free_ids(rows, rows.selectExpr("0L AS id")).collect()}
    taken = spark.createDataFrame([(first["k3"],), (first["k4"],)], "id long")
    again = {r.file_path: r.id for r in with_free_ids(rows, taken).collect()}
    assert {k for k in first if first[k] != again[k]} == {"k3", "k4"}
    assert len(set(again.values()) | {first["k3"], first["k4"]}) == 52


def test_table_and_index_follow_a_scan(spark, duck, tables_dir, tmp_path):
    root = str(tmp_path / "library")
    found = upkeep.update_table_and_index(spark, tables_dir, root=root)
    scanned = {k: c for k, c in duck.execute(f"SELECT {sql.uri('path')}, content FROM ({sql.SCANNED})").fetchall()}
    stored = duck.execute(f"SELECT e.*, cell FROM ({sql.cells_of(sql.CORPUS, keep='file_path, id, clip_embeddings')}) e").fetchdf()
    stored = {r.file_path: (r.id, list(r.clip_embeddings)) for r in stored.itertuples() if r.file_path in scanned}
    known = {k for (k,) in duck.execute("SELECT DISTINCT file_path FROM image_embeddings").fetchall()}
    cells = duck.execute("SELECT cell, centroid FROM index_centroids ORDER BY cell").fetchall()
    centroids = np.array([c for _, c in cells], float)
    rows = {r.file_path: r for r in found.collect()}
    fresh = set()
    for key in scanned.keys() - known:
        try:
            vector = np.resize(GridMeanEncoder().embed(decode_image(scanned[key])[0]), 512)
        except ValueError:
            continue
        fresh.add(key)
        assert np.allclose(rows[key].clip_embeddings, vector)
        assert rows[key].cell == cells[((centroids - vector.astype(float))**2).sum(1).argmin()][0]
    assert fresh and set(rows) == fresh | set(stored)
    assert all((rows[k].id, rows[k].clip_embeddings) == v for k, v in stored.items())

    versions = list_versions(spark, f"{root}/index")
    again = upkeep.update_table_and_index(spark, tables_dir, root=root)
    assert rows_of(again) == rows_of(found) and list_versions(spark, f"{root}/index") == versions
    assert sync_from_table(spark, f"{root}/index", open_table(spark, f"{root}/table")) is None


@pytest.mark.parametrize("odd", [False, True])
def test_overwritten_files(spark, duck, odd_duck, tables_dir, odd_dir, tmp_path, odd):
    con, folder = (odd_duck, odd_dir) if odd else (duck, tables_dir)
    found = {r.file_path: r for r in upkeep.reembed_overwritten_files(spark, folder, root=str(tmp_path)).collect()}
    wanted = con.execute(f"""
        SELECT f.file_path, f.t, c._commit_timestamp, c.id, f.content FROM (
          SELECT {sql.uri('path')} AS file_path, any_value("modificationTime") AS t, any_value(content) AS content
          FROM ({sql.SCANNED}) GROUP BY 1) f
        JOIN (SELECT * FROM embedding_changes WHERE _change_type <> 'update_preimage' QUALIFY row_number() OVER (
          PARTITION BY file_path ORDER BY _commit_version DESC, _change_type = 'delete' DESC, id DESC) = 1) c USING (file_path)
        WHERE c._change_type <> 'delete' AND f.t > c._commit_timestamp""").fetchall()
    assert set(found) == {w[0] for w in wanted} and (odd or found)
    for key, _, _, row_id, content in wanted:
        assert found[key].id == row_id and found[key].modificationTime > found[key].embedded_at
        try:
            assert np.allclose(found[key].clip_embeddings, GridMeanEncoder().embed(decode_image(content)[0]))
        except ValueError:
            assert found[key].clip_embeddings is None
    table = open_table(spark, f"{tmp_path}/table")
    feed = spark.read.parquet(f"{folder}/embedding_changes.parquet").unionByName(table.changes())
    assert upkeep.stale_embeddings(spark, folder, feed).isEmpty()
    saved = {r.file_path: r.clip_embeddings for r in table.rows().collect()}
    assert all(saved[k] == r.clip_embeddings for k, r in found.items())
