"""Versioned vector index kept in step with the embedding table's change feed.

An index root holds numbered versions ``v=000001, v=000002, …``.  Each version
is complete on its own: entries (partitioned by cell), centroids, per-cell
stats, the key state and a sync report.  A version counts only once its report
is written, so a reader never sees a half-written sync; readers take the
newest complete version.  What a stopped sync left behind is never read, and
the next attempt at the same version gets a folder of its own.

The key state remembers, for every key ever changed, the rank of its last
applied change (version, delete flag, id), deletes included.  A change applies
only when it outranks that state, so a late change for an older version, or a
replayed batch, cannot revive a deleted key or undo a newer update.

Only changed keys are assigned a cell again; unchanged entries keep theirs.
A sync rewrites only the cells it touches (where a changed key was or now
goes); every other cell is carried over by reference: the version's cell table
names, per cell, the version folder ("home") that holds its files.  Once more
than ``MAX_HOMES`` folders are referenced, the next sync rewrites every cell,
so reading an index never takes more than that many scans.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.functions.vectors import DEFAULT_DIM, is_valid_vector
from imagelake.operators.changes import UPSERTS, change_rank, decisive_changes
from imagelake.operators.vector_index import (CELLS_SCHEMA, CellIndex, Centroids, assign_cells,
                                              centroids_frame, collect_centroids, read_entries)
from imagelake.session import cut_lineage, small_frame

# The key state holds each changed key's last applied change as its full
# order key (see ``changes.change_rank``), deletes included.
# Per-cell figures of a version, with the folder holding each cell's files.
VERSION_CELLS_SCHEMA = CELLS_SCHEMA + ", home string"
# Reading a version unions one scan per home folder; beyond this many the next
# sync rewrites all cells into one folder.
MAX_HOMES = 16
FOLDER_NAME = re.compile(r"v=(\d+)(-[0-9a-f]+)?")

STATE_SCHEMA = ("`{key}` string, __rank struct<_commit_version: bigint, __is_delete: int, "
                "__order: bigint, __has_vector: int, __length: int, __vector: array<float>>")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def version_folders(spark: SparkSession, root: str, last: str = "report") -> dict[int, str]:
    """The folder of every complete version under ``root``, oldest first; ``last`` is the
    part that is written last."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True)
    found = {int(m[1]): f"{root.rstrip('/')}/{m[0]}" for m in map(FOLDER_NAME.fullmatch, names)
             if m and path_exists(spark, f"{root.rstrip('/')}/{m[0]}/{last}/_SUCCESS")}
    return dict(sorted(found.items()))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    return list(version_folders(spark, root))


def new_version_path(spark: SparkSession, root: str, version: int) -> str:
    """Where to write a version: its usual folder, or one of its own if an
    attempt that stopped has left that one behind."""
    path = version_path(root, version)
    return f"{path}-{uuid.uuid4().hex[:12]}" if path_exists(spark, path) else path


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = list_versions(spark, root)
    return versions[-1] if versions else None


def open_version(spark: SparkSession, root: str, version: int | None = None,
                 key: str = "file_path", vector: str = "clip_embeddings") -> CellIndex:
    v = version if version is not None else latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no complete index version under {root}")
    path = version_folders(spark, root)[v]
    cents = collect_centroids(spark.read.parquet(f"{path}/centroids"))
    cells = spark.read.schema(VERSION_CELLS_SCHEMA).parquet(f"{path}/cells").toPandas()
    homes = {int(c): (h if isinstance(h, str) else path)
             for c, h in zip(cells["cell"], cells["home"])}
    stats = cells.drop(columns=["home"])
    return CellIndex(path, key, vector, ("id",), cents, stats, homes)


def _write_version(spark: SparkSession, path: str, entries: DataFrame, centroids: Centroids,
                   state: DataFrame, report, key: str,
                   carried: pd.DataFrame | None = None) -> None:
    """Write a version whose own folder holds ``entries`` (the rewritten
    cells); ``carried`` (cell figures with homes) lists the cells kept from
    earlier versions.  ``report`` is a DataFrame or a function of the number of
    entries in the version that returns one."""
    (entries.repartitionByRange("cell", key)
     .write.mode("errorifexists").partitionBy("cell").parquet(f"{path}/entries"))
    # Figures of the rewritten cells come from the files just written, reading
    # only the three narrow columns they need.
    written = read_entries(spark, path, key)
    own = (written.groupBy("cell").agg(F.count(F.lit(1)).alias("entries"),
                                       F.max("cell_distance").alias("radius"),
                                       F.max("unit_distance").alias("unit_radius"))
           .toPandas())
    own["home"] = path
    cells = own if carried is None or len(carried) == 0 else pd.concat([own, carried],
                                                                         ignore_index=True)
    cells = cells.astype({"cell": "int32", "entries": "int64", "radius": "float64",
                          "unit_radius": "float64", "home": object})
    small_frame(spark, cells, VERSION_CELLS_SCHEMA).coalesce(1).write.mode(
        "errorifexists").parquet(f"{path}/cells")
    if callable(report):
        report = report(int(cells["entries"].sum()) if len(cells) else 0)
    centroids_frame(spark, centroids).coalesce(1).write.mode("errorifexists").parquet(
        f"{path}/centroids")
    state.write.mode("errorifexists").parquet(f"{path}/key_state")
    # The report is written last: its presence marks the version complete.
    report.coalesce(1).write.mode("errorifexists").parquet(f"{path}/report")


def create_index(spark: SparkSession, root: str, entries: DataFrame, centroids: Centroids,
                 key: str = "file_path", vector: str = "clip_embeddings") -> CellIndex:
    """Version 1: the entries (key, vector, id) with cells, and an empty key state."""
    if latest_version(spark, root) is not None:
        raise FileExistsError(f"an index already exists under {root}")
    assigned = assign_cells(entries.select(key, vector, "id"), vector, centroids)
    state = spark.createDataFrame([], STATE_SCHEMA.format(key=key))

    def report(n: int) -> DataFrame:
        pdf = pd.DataFrame({"version": [1], "entries": [n], "upserts": [0], "deletes": [0],
                            "rejected": [0]})
        return small_frame(
            spark, pdf, "version long, entries long, upserts long, deletes long, rejected long")
    _write_version(spark, new_version_path(spark, root, 1), assigned, centroids, state, report, key)
    return open_version(spark, root, 1, key, vector)


def sync_index(spark: SparkSession, root: str, changes: DataFrame, key: str = "file_path",
               vector: str = "clip_embeddings", dim: int = DEFAULT_DIM,
               sources: DataFrame | None = None) -> CellIndex:
    """Apply a batch of feed rows to the newest version and write the next one.

    Preimages are ignored and repeats collapse; per key the deciding change
    applies when it outranks the key state.  A deciding delete, or an upsert
    with an invalid vector, removes the key; a valid upsert sets vector and id
    and is assigned its cell.  Applying the same changes again changes nothing.
    ``sources`` (a column ``file``) names the files that the changes came from;
    it is kept with the version."""
    current = latest_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no index under {root}; create one first")
    prev = open_version(spark, root, current, key, vector)
    prev_path = prev.path
    entries = prev.entries(spark)
    state = spark.read.schema(STATE_SCHEMA.format(key=key)).parquet(f"{prev_path}/key_state")

    decisive = decisive_changes(changes, key).select(
        key, vector, "id", "_change_type", change_rank("id", vector).alias("__rank"))
    applied = (decisive.join(state.select(key, F.col("__rank").alias("__old")), key, "left")
               .where(F.col("__old").isNull() | (F.col("__rank") > F.col("__old")))
               .drop("__old")).transform(cut_lineage)

    upsert_ok = F.col("_change_type").isin(*UPSERTS) & is_valid_vector(vector, dim)
    fresh = assign_cells(applied.where(upsert_ok).select(key, vector, "id"), vector,
                         prev.centroids).transform(cut_lineage)
    # Cells a changed key leaves (read from the narrow key and cell columns)
    # and cells fresh vectors go to; both sets are bounded by the cell count.
    left = (entries.select(key, "cell").join(applied.select(key), key, "left_semi")
            .select("cell").distinct())
    touched = {int(r["cell"]) for r in left.union(fresh.select("cell").distinct()).collect()}
    homes = prev.homes or {}
    if len(set(homes.values())) >= MAX_HOMES:
        touched |= set(homes)
    in_touched = F.col("cell").isin(sorted(touched)) if touched else F.lit(False)
    kept = entries.where(in_touched).join(applied.select(key), key, "left_anti")
    new_entries = kept.select(key, vector, "id", "cell", "cell_distance",
                              "unit_distance").unionByName(
        fresh.select(key, vector, "id", "cell", "cell_distance", "unit_distance"))
    carried = prev.stats.assign(home=[homes.get(int(c), prev_path) for c in prev.stats["cell"]])
    carried = carried[~carried["cell"].astype(int).isin(touched)]
    new_state = (state.unionByName(applied.select(key, "__rank"))
                 .groupBy(key).agg(F.max("__rank").alias("__rank")))
    report = applied.agg(
        F.lit(current + 1).cast("long").alias("version"),
        F.lit(None).cast("long").alias("entries"),
        F.count_if(upsert_ok).cast("long").alias("upserts"),
        F.count_if(F.col("_change_type") == "delete").cast("long").alias("deletes"),
        F.count_if(F.col("_change_type").isin(*UPSERTS) & ~is_valid_vector(vector, dim))
        .cast("long").alias("rejected"))

    def with_entries(n: int) -> DataFrame:
        return report.withColumn("entries", F.lit(n).cast("long"))
    path = new_version_path(spark, root, current + 1)
    if sources is not None:
        sources.write.mode("errorifexists").parquet(f"{path}/sources")
    _write_version(spark, path, new_entries, prev.centroids,
                   new_state, with_entries, key, carried)
    return open_version(spark, root, current + 1, key, vector)


def index_entries(spark: SparkSession, index: CellIndex, key: str = "file_path",
                  vector: str = "clip_embeddings") -> DataFrame:
    return index.entries(spark).select(key, "id", "cell", vector)
