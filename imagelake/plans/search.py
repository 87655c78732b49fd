"""Similarity-search jobs over the stored embeddings.

Every job builds (or opens) a cell index version under the shared work folder
and searches it with the cogrouped kernel of ``operators.vector_index``.  Exact
jobs that are not tied to the index's own centroids use reference points picked
from the entries themselves; results are exact either way.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.functions.paths import file_uri, folder_of
from imagelake.functions.vectors import (has_bad_element, is_valid_vector, is_zero_vector,
                                         vector_status)
from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.changes import change_rank
from imagelake.operators.groups import linked_groups
from imagelake.operators.inference import embed_images
from imagelake.operators.audit import key_counts
from imagelake.operators.index_build import build_index
from imagelake.operators.validate import latest_valid_entries
from imagelake.operators.vector_index import (CellIndex, choose_pivots, collect_centroids,
                                              new_index_path, open_index, range_pairs, search,
                                              write_index)
from imagelake.plans import sql_parts as sql
from imagelake.plans.common import (DIM, corpus, distinct_requests, embeddings, scanned_rows,
                                    table, with_scan_key)
from imagelake.session import cut_lineage, small_frame, work_path

K = 10
NEAR_DUPLICATE_RADIUS = 1.0
DEFAULT_N_PROBE = 8
RECALL_PROBES = (1, 4, 8, 16, 64)


def index_over(spark: SparkSession, entries: DataFrame, centroids=None,
               metadata: tuple[str, ...] = ("id",)) -> CellIndex:
    """Write a fresh index version of ``entries`` (file_path, vector, metadata).
    The entries are checkpointed first: picking reference points and writing
    the index both read them."""
    entries = entries.transform(cut_lineage)
    cents = centroids if centroids is not None else choose_pivots(entries, "clip_embeddings",
                                                                 "file_path")
    return write_index(entries, cents, new_index_path(work_path(spark, "index")),
                       "file_path", "clip_embeddings", metadata)


def centroid_index(spark: SparkSession, tables_dir: str, entries: DataFrame | None = None) -> CellIndex:
    cents = collect_centroids(table(spark, tables_dir, "index_centroids"))
    return index_over(spark, entries if entries is not None else corpus(spark, tables_dir), cents)


def valid_queries(spark: SparkSession, tables_dir: str, nonzero: bool = False) -> DataFrame:
    q = distinct_requests(spark, tables_dir).where(is_valid_vector("query_vector", DIM))
    if nonzero:
        q = q.where(~is_zero_vector("query_vector"))
    return q.select("request_id", "query_vector")


def _knn(spark, tables_dir, metric: str) -> DataFrame:
    entries = corpus(spark, tables_dir)
    if metric == "cosine":
        entries = entries.where(~is_zero_vector("clip_embeddings"))
    index = index_over(spark, entries)
    q = valid_queries(spark, tables_dir, nonzero=metric == "cosine")
    return search(index, q, query_key="request_id", query_vector="query_vector", k=K,
                  metric=metric, exact=True)


def knn_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10 nearest stored embeddings (L2) for every logged query vector."""
    return _knn(spark, tables_dir, "l2").select(
        "request_id", "rank", "file_path", F.col("cost").alias("distance"))


def knn_exact_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10 most similar stored embeddings by cosine distance."""
    return _knn(spark, tables_dir, "cosine").select(
        "request_id", "rank", "file_path", F.col("cost").alias("distance"))


def knn_exact_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10 stored embeddings with the largest inner product."""
    return _knn(spark, tables_dir, "dot").select(
        "request_id", "rank", "file_path", (-F.col("cost")).alias("score"))


def _neighbours(index: CellIndex, images: DataFrame, candidates: int | None = None) -> DataFrame:
    """The ``K`` nearest other images of each of ``images``: exactly, or among the
    ``candidates`` entries and more of the nearest cells."""
    return search(index, images, query_key="file_path", query_vector="clip_embeddings", k=K,
                  metric="l2", exact=candidates is None, exclude_self="file_path",
                  result_key="neighbor", min_candidates=candidates).select(
        "file_path", "rank", "neighbor", F.col("cost").alias("distance"))


def knn_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored image's 10 nearest other images, exactly."""
    index = index_over(spark, corpus(spark, tables_dir))
    return _neighbours(index, index.entries(spark).select("file_path", "clip_embeddings"))


def approx_knn_graph(spark: SparkSession, tables_dir: str, recall: float = 0.95,
                     tested: int = 200) -> DataFrame:
    """About 10 nearest other images per image: each image searches only its
    nearest cells, then ranks their entries by exact distance.

    How many entries a search covers follows from the data: it grows until
    ``tested`` images, chosen by a hash of their path, find the share ``recall`` of
    their true neighbours."""
    index = index_over(spark, corpus(spark, tables_dir))
    images = index.entries(spark).select("file_path", "clip_embeddings")
    some = cut_lineage(images.orderBy(F.xxhash64("file_path"), "file_path").limit(tested))
    true = cut_lineage(_neighbours(index, some).select("file_path", "neighbor"))
    wanted, entries, candidates = recall * true.count(), sum(index.cell_counts().values()), 20 * K
    while candidates < entries and _neighbours(index, some, candidates).join(
            true, ["file_path", "neighbor"], "left_semi").count() < wanted:
        candidates *= 2
    return _neighbours(index, images, candidates)


def near_duplicate_pairs(spark: SparkSession, tables_dir: str,
                         radius: float = NEAR_DUPLICATE_RADIUS) -> DataFrame:
    """All unordered pairs of stored images within L2 ``radius``."""
    return range_pairs(index_over(spark, corpus(spark, tables_dir)), radius, exact=True)


def near_duplicate_groups(spark: SparkSession, tables_dir: str,
                          radius: float = NEAR_DUPLICATE_RADIUS) -> DataFrame:
    """Groups of stored images that links within L2 ``radius`` join, directly or
    through others.  Of images with the same vector only one is compared; the others
    are linked to it, so many copies do not make all their pairs."""
    entries = corpus(spark, tables_dir).transform(cut_lineage)
    single = entries.groupBy("clip_embeddings").agg(F.min("file_path").alias("file_path"), F.min("id").alias("id")).transform(cut_lineage)
    copies = (entries.select("file_path", "clip_embeddings")
              .join(single.select("clip_embeddings", F.col("file_path").alias("kept")), "clip_embeddings")
              .where("file_path != kept").select(F.col("kept").alias("file_path_a"), F.col("file_path").alias("file_path_b")))
    near = range_pairs(index_over(spark, single), radius, exact=True).select("file_path_a", "file_path_b")
    return linked_groups(near.unionByName(copies), "file_path_a", "file_path_b").toDF("file_path", "group_path", "members")


def approx_near_duplicate_pairs(spark: SparkSession, tables_dir: str,
                                radius: float = NEAR_DUPLICATE_RADIUS,
                                n_probe: int = 2) -> DataFrame:
    """Pairs within ``radius`` found by probing each image's ``n_probe``
    nearest cells only; every pair returned is a true pair."""
    return range_pairs(index_over(spark, corpus(spark, tables_dir)), radius, exact=False,
                       n_probe=n_probe)


def index_search(spark: SparkSession, tables_dir: str, n_probe: int = 4) -> DataFrame:
    """Approximate 10 nearest through the cell index: the query's ``n_probe``
    nearest cells only, ranked by L2."""
    index = centroid_index(spark, tables_dir)
    q = valid_queries(spark, tables_dir)
    return search(index, q, query_key="request_id", query_vector="query_vector", k=K,
                  metric="l2", exact=False, n_probe=n_probe).select(
        "request_id", "rank", "file_path", "cell", F.col("cost").alias("distance"))


def index_recall_at_k(spark: SparkSession, tables_dir: str,
                      probes: tuple[int, ...] = RECALL_PROBES) -> DataFrame:
    """Recall@10 of the cell index against exact search, per number of probed cells."""
    index = centroid_index(spark, tables_dir)
    q = valid_queries(spark, tables_dir).transform(cut_lineage)
    exact = search(index, q, query_key="request_id", query_vector="query_vector", k=K,
                   exact=True).select("request_id", "file_path").transform(cut_lineage)
    truth = exact.groupBy("request_id").agg(F.count(F.lit(1)).alias("truth"))
    found = None
    for p in probes:
        approx = search(index, q, query_key="request_id", query_vector="query_vector", k=K,
                        exact=False, n_probe=p).select("request_id", "file_path",
                                                       F.lit(p).alias("n_probe"))
        found = approx if found is None else found.unionByName(approx)
    hits = (found.join(exact, ["request_id", "file_path"])
            .groupBy("n_probe", "request_id").agg(F.count(F.lit(1)).alias("hits")))
    per_query = (truth.withColumn("n_probe", F.explode(F.array(*[F.lit(p) for p in probes])))
                 .join(hits, ["n_probe", "request_id"], "left")
                 .select("n_probe", "request_id",
                         (F.coalesce("hits", F.lit(0)) / F.col("truth")).alias("recall")))
    n_queries = q.count()
    return (per_query.groupBy("n_probe").agg(F.avg("recall").alias("recall_at_10"))
            .select(F.col("n_probe").cast("int"), F.lit(n_queries).cast("bigint").alias("queries"),
                    "recall_at_10"))


def knn_exact_filtered(spark: SparkSession, tables_dir: str, since: str = "2026-04-01 00:00:00 UTC") -> DataFrame:
    """Exact 10 nearest stored embeddings (L2) for every logged query vector, among
    images whose file was modified at ``since`` or later.  The time is stored in the
    index; cells without such files are not searched."""
    files = (table(spark, tables_dir, "image_files").select(file_uri("path").alias("file_path"), "modificationTime")
             .dropDuplicates(["file_path"]))
    entries = corpus(spark, tables_dir).join(files, "file_path", "left")
    index = index_over(spark, entries, metadata=("id", "modificationTime"))
    recent = index.filtered(spark, modificationTime=(F.lit(since).cast("timestamp"), None))
    return search(recent, valid_queries(spark, tables_dir), query_key="request_id", query_vector="query_vector", k=K,
                  exact=True, payload=("modificationTime",)).select(
        "request_id", "rank", "file_path", "modificationTime", F.col("cost").alias("distance"))


def build_vector_index_by_id(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Index the embedding table by row id, so that files listed twice keep both rows,
    with path and folder as metadata.  Fails if an id is null or on several rows.  The
    counts of skipped rows per fault are written beside the index; returns the entries
    as read back from it."""
    path = path or new_index_path(work_path(spark, "index_by_id"))
    rows = embeddings(spark, tables_dir).withColumn("folder", folder_of("file_path"))
    cents = collect_centroids(table(spark, tables_dir, "index_centroids"))
    skipped = build_index(rows, path, "id", "clip_embeddings", DIM, cents, metadata=("file_path", "folder")).skipped
    small_frame(spark, pd.DataFrame({"fault": list(skipped), "rows": list(skipped.values())}).astype({"fault": object, "rows": "int64"}),
                "fault string, rows long").write.mode("errorifexists").parquet(f"{path}/skipped")
    return open_index(spark, path).entries(spark).select("id", "file_path", "folder", "cell", "clip_embeddings")


def build_vector_index(spark: SparkSession, tables_dir: str, table_name: str | None = None,
                       report_dir: str | None = None) -> DataFrame:
    """Read the embedding table by name, check it against the index contract,
    and write a keyed 512-dimension index over the given centroids.  Writes a
    key report (distinct keys, keys on several rows) and the skipped-row
    counts per fault beside the index; returns the entries."""
    name = table_name or _register(spark, tables_dir)
    src = spark.table(name)
    report = report_dir or work_path(spark, "index_build_report")
    key_counts(src, "file_path").write.mode("errorifexists").parquet(f"{report}/keys")
    (src.select(vector_status("clip_embeddings", DIM).alias("fault"))
     .where(F.col("fault") != "ok").groupBy("fault").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(f"{report}/skipped"))
    entries = latest_valid_entries(src.where(F.col("file_path").isNotNull()), "file_path",
                                   "clip_embeddings", "id", DIM).select(
        "file_path", "id", "clip_embeddings")
    index = centroid_index(spark, tables_dir, entries)
    return index.entries(spark).select("file_path", "id", "cell", "clip_embeddings")


def _register(spark: SparkSession, tables_dir: str) -> str:
    name = f"image_embeddings_{uuid.uuid4().hex[:8]}"
    embeddings(spark, tables_dir).createOrReplaceTempView(name)
    return name


def index_cell_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and mean distance to the centroid per cell, empty cells included."""
    index = centroid_index(spark, tables_dir)
    per_cell = index.entries(spark).groupBy("cell").agg(
        F.count(F.lit(1)).alias("entries"), F.avg("cell_distance").alias("mean_distance"))
    cells = table(spark, tables_dir, "index_centroids").select(F.col("cell").cast("int"))
    return (cells.join(per_cell, "cell", "left")
            .select("cell", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    "mean_distance"))


# --------------------------------------------------------------------------
# request log
# --------------------------------------------------------------------------

def _example_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding key: has any row, has a valid vector."""
    return (embeddings(spark, tables_dir).where(F.col("file_path").isNotNull())
            .groupBy("file_path")
            .agg(F.lit(True).alias("__known"),
                 F.max(is_valid_vector("clip_embeddings", DIM).cast("int")).alias("__valid")))


def request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with ``status``: no_query, unknown_example,
    invalid_example, bad_dimension, bad_element, bad_k or ok."""
    req = distinct_requests(spark, tables_dir)
    look = _example_lookup(spark, tables_dir).withColumnRenamed("file_path", "example_path")
    j = req.join(look, "example_path", "left")
    qv = F.col("query_vector")
    status = (F.when(qv.isNull() & F.col("example_path").isNull(), "no_query")
              .when(qv.isNull() & F.col("__known").isNull(), "unknown_example")
              .when(qv.isNull() & (F.coalesce(F.col("__valid"), F.lit(0)) == 0), "invalid_example")
              .when(qv.isNotNull() & (F.size(qv) != DIM), "bad_dimension")
              .when(qv.isNotNull() & has_bad_element(qv), "bad_element")
              .when(F.col("k").isNull() | (F.col("k") < 1), "bad_k")
              .otherwise("ok"))
    return j.withColumn("status", status).drop("__known", "__valid")


def search_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each logged request can be answered and, if not, why."""
    return request_status(spark, tables_dir).select("request_id", "status")


def resolved_requests(spark: SparkSession, tables_dir: str, entries: DataFrame,
                      rejects_path: str | None = None) -> DataFrame:
    """Requests with their query vector (given, or the entry vector of the
    example), keeping those that can be answered; the rest are written to a
    rejects table with their status."""
    status = request_status(spark, tables_dir)
    ex = entries.select(F.col("file_path").alias("example_path"),
                        F.col("clip_embeddings").alias("__ex"))
    # Only requests that name an example and give no vector need the index, and of
    # the index only the entries they name.
    by_example = F.col("example_path").isNotNull() & F.col("query_vector").isNull()
    asking = status.where(by_example)
    ex = ex.join(asking.select("example_path").distinct(), "example_path", "left_semi")
    r = (status.where(~by_example).withColumn("qvec", F.col("query_vector"))
         .unionByName(asking.join(ex, "example_path", "left").withColumnRenamed("__ex", "qvec")))
    r = r.transform(cut_lineage)
    (r.where(F.col("status") != "ok").select("request_id", "status")
     .write.mode("errorifexists").parquet(rejects_path or work_path(spark, "rejected_requests")))
    return r.where(F.col("status") == "ok").select("request_id", "qvec", "k", "n_probe",
                                                   "path_prefix")


def answer_search_requests_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answerable request's k nearest indexed images (L2), after its
    path-prefix filter."""
    entries = corpus(spark, tables_dir)
    index = index_over(spark, entries)
    req = resolved_requests(spark, tables_dir, index.entries(spark))
    return search(index, req, query_key="request_id", query_vector="qvec", k="k",
                  prefix="path_prefix", exact=True).select(
        "request_id", "rank", "file_path", F.col("cost").alias("distance"))


def answer_search_requests_index(spark: SparkSession, tables_dir: str,
                                 default_n_probe: int = DEFAULT_N_PROBE) -> DataFrame:
    """Every answerable request through the cell index: its ``n_probe`` nearest
    cells (null: the default; more than the cells: all), prefix filter, L2 rank."""
    index = centroid_index(spark, tables_dir)
    n_cells = len(index.centroids.cells)
    req = resolved_requests(spark, tables_dir, index.entries(spark)).withColumn(
        "n_probe", F.least(F.coalesce(F.col("n_probe"), F.lit(default_n_probe)), F.lit(n_cells)))
    return search(index, req, query_key="request_id", query_vector="qvec", k="k",
                  prefix="path_prefix", exact=False, n_probe="n_probe").select(
        "request_id", "rank", "file_path", F.col("cost").alias("distance"))


def index_history(table_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """``(file_path, clip_embeddings, valid_from, valid_until)``: every vector that the index
    held, with the times between which it did.

    A change decides from its commit until one that outranks it is committed.  Only keys
    and times go through the window, and of a commit one row per key."""
    last = F.lit("9999-12-31 00:00:00 UTC").cast("timestamp")
    upserts = ("insert", "update_postimage", "delete")
    changes = (feed.where(F.col("_change_type").isin(*upserts)).groupBy("file_path", "_commit_version", "_commit_timestamp")
               .agg(F.max_by(F.struct("_change_type", "clip_embeddings"), change_rank()).alias("row")).transform(cut_lineage))
    later = Window.partitionBy("file_path").orderBy("_commit_version", "_commit_timestamp").rowsBetween(1, Window.unboundedFollowing)
    times = changes.select("file_path", "_commit_version", "_commit_timestamp",
                           F.coalesce(F.min("_commit_timestamp").over(later), last).alias("valid_until"))
    changed = (changes.where("row._change_type != 'delete'").where(is_valid_vector(F.col("row.clip_embeddings"), DIM))
               .join(times.where("_commit_timestamp < valid_until"), ["file_path", "_commit_version", "_commit_timestamp"])
               .select("file_path", "row.clip_embeddings", F.col("_commit_timestamp").alias("valid_from"), "valid_until"))
    first = changes.groupBy("file_path").agg(F.min("_commit_timestamp").alias("until"))
    stored = table_rows.join(first, "file_path", "left").select(
        "file_path", "clip_embeddings", F.lit("0001-01-01 00:00:00 UTC").cast("timestamp").alias("valid_from"),
        F.coalesce("until", last).alias("valid_until"))
    return stored.unionByName(changed)


def replay_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered exactly from the index as it stood at that moment:
    what its user would have seen then.  One index holds all vectors with the times of
    their validity, so requests of all times are answered in one search."""
    entries = index_history(corpus(spark, tables_dir), table(spark, tables_dir, "embedding_changes"))
    index = index_over(spark, entries, metadata=("valid_from", "valid_until"))
    asked = distinct_requests(spark, tables_dir).where("k >= 1").select(
        "request_id", "requested_at", "example_path", "query_vector", "k", "path_prefix").transform(cut_lineage)
    by_example = asked.where("query_vector IS NULL").drop("query_vector")
    examples = index.entries(spark).join(by_example.select(F.col("example_path").alias("file_path")).distinct(), "file_path", "left_semi")
    found = by_example.join(examples, (F.col("example_path") == F.col("file_path")) & (F.col("valid_from") <= F.col("requested_at"))
                            & (F.col("requested_at") < F.col("valid_until"))).withColumnRenamed("clip_embeddings", "query_vector")
    queries = asked.unionByName(found.select(asked.columns)).where(is_valid_vector("query_vector", DIM))
    return search(index, queries, query_key="request_id", query_vector="query_vector", k="k", prefix="path_prefix",
                  exact=True, moment="requested_at").select("request_id", "rank", "file_path", F.col("cost").alias("distance"))


def similar_images(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Which k images are most like each one?  Embeds every scanned image with
    the registered encoder and links it to its k nearest other images by L2."""
    rows = with_scan_key(scanned_rows(spark, tables_dir)).select("file_path", "content")
    embedded = (embed_images(rows, GridMeanEncoder())
                .where(F.col("clip_embeddings").isNotNull())
                .dropDuplicates(["file_path"])
                .select("file_path", F.lit(0).cast("bigint").alias("id"), "clip_embeddings")
                .transform(cut_lineage))
    index = index_over(spark, embedded)
    q = index.entries(spark).select("file_path", "clip_embeddings")
    return search(index, q, query_key="file_path", query_vector="clip_embeddings", k=k,
                  exclude_self="file_path", result_key="similar").select(
        F.col("file_path").alias("query_path"), "rank", F.col("similar").alias("file_path"),
        F.col("cost").alias("distance"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) for the jobs above.
# --------------------------------------------------------------------------

def _ranked(scored: str, order: str, k: str = "10") -> str:
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {order})::INT AS rank
               FROM ({scored}))
WHERE rank <= {k}
"""


EXACT_L2_NEIGHBOURS_SQL = "SELECT request_id, rank, file_path, distance FROM (" + _ranked(f"""
SELECT q.request_id, c.file_path, {sql.dist('q.query_vector', 'c.clip_embeddings')} AS distance
FROM ({sql.VALID_QUERIES}) q, ({sql.CORPUS}) c""", "distance, file_path") + ")"

RECENT_NEIGHBOURS_SQL = "SELECT request_id, rank, file_path, \"modificationTime\", distance FROM (" + _ranked(f"""
SELECT q.request_id, c.file_path, f.t AS "modificationTime", {sql.dist('q.query_vector', 'c.clip_embeddings')} AS distance
FROM ({sql.VALID_QUERIES}) q, ({sql.CORPUS}) c
JOIN (SELECT DISTINCT {sql.uri('path')} AS file_path, "modificationTime" AS t FROM image_files) f ON f.file_path = c.file_path
WHERE f.t >= TIMESTAMPTZ '2026-04-01 00:00:00+00'""", "distance, file_path") + ")"

ENTRIES_BY_ID_SQL = f"""
SELECT id, file_path, {sql.folder('file_path')} AS folder, cell, clip_embeddings FROM (
  SELECT e.id, e.file_path, e.clip_embeddings, c.cell,
         row_number() OVER (PARTITION BY e.id ORDER BY {sql.dist('e.clip_embeddings', 'c.centroid')}, c.cell) AS r
  FROM image_embeddings e, index_centroids c WHERE {sql.valid('e.clip_embeddings')}) WHERE r = 1
"""

EXACT_COSINE_NEIGHBOURS_SQL = "SELECT request_id, rank, file_path, distance FROM (" + _ranked(f"""
SELECT q.request_id, c.file_path,
       1 - list_inner_product(q.query_vector::DOUBLE[], c.clip_embeddings::DOUBLE[])
           / ({sql.norm('q.query_vector')} * {sql.norm('c.clip_embeddings')}) AS distance
FROM ({sql.VALID_QUERIES}) q, ({sql.CORPUS}) c
WHERE list_bool_or(list_transform(q.query_vector, lambda x: x <> 0))
  AND list_bool_or(list_transform(c.clip_embeddings, lambda x: x <> 0))""",
                                                                                    "distance, file_path") + ")"

EXACT_DOT_NEIGHBOURS_SQL = "SELECT request_id, rank, file_path, score FROM (" + _ranked(f"""
SELECT q.request_id, c.file_path,
       list_inner_product(q.query_vector::DOUBLE[], c.clip_embeddings::DOUBLE[]) AS score
FROM ({sql.VALID_QUERIES}) q, ({sql.CORPUS}) c""", "score DESC, file_path") + ")"

NEIGHBOUR_GRAPH_SQL = f"""
SELECT file_path, rank, neighbor, distance FROM (
  SELECT a.file_path, b.file_path AS neighbor,
         {sql.dist('a.clip_embeddings', 'b.clip_embeddings')} AS distance,
         row_number() OVER (PARTITION BY a.file_path
                            ORDER BY {sql.dist('a.clip_embeddings', 'b.clip_embeddings')},
                                     b.file_path)::INT AS rank
  FROM ({sql.CORPUS}) a, ({sql.CORPUS}) b WHERE a.file_path <> b.file_path)
WHERE rank <= 10
"""

NEAR_PAIRS_SQL = f"""
SELECT a.file_path AS file_path_a, b.file_path AS file_path_b,
       {sql.dist('a.clip_embeddings', 'b.clip_embeddings')} AS distance
FROM ({sql.CORPUS}) a, ({sql.CORPUS}) b
WHERE a.file_path < b.file_path AND {sql.dist('a.clip_embeddings', 'b.clip_embeddings')} <= 1.0
"""

NEAR_GROUPS_SQL = f"""
WITH RECURSIVE p AS ({NEAR_PAIRS_SQL}),
e AS (SELECT file_path_a AS a, file_path_b AS b FROM p UNION ALL SELECT file_path_b, file_path_a FROM p),
r(file_path, other) AS (SELECT a, b FROM e UNION SELECT r.file_path, e.b FROM r JOIN e ON e.a = r.other)
SELECT file_path, min(other) AS group_path, count(DISTINCT other)::BIGINT AS members FROM r GROUP BY file_path
"""

INDEX_ENTRIES_SQL = f"""
SELECT file_path, id, cell::INT AS cell, clip_embeddings
FROM ({sql.cells_of(sql.CORPUS, keep='file_path, id, clip_embeddings')})
"""

CELL_SIZES_SQL = f"""
WITH e AS ({sql.cells_of(sql.CORPUS, keep='file_path')})
SELECT c.cell::INT AS cell, count(e.file_path)::BIGINT AS entries, avg(e.cell_distance) AS mean_distance
FROM index_centroids c LEFT JOIN e ON e.cell = c.cell GROUP BY c.cell
"""


def _probe_sql(queries: str, vec: str, n_probe: str) -> str:
    """(request_id, cell) for the ``n_probe`` centroids nearest each query."""
    return f"""
SELECT request_id, cell FROM (
  SELECT q.request_id, c.cell,
         row_number() OVER (PARTITION BY q.request_id
                            ORDER BY {sql.dist(f'q.{vec}', 'c.centroid')}, c.cell) AS o, {n_probe} AS np
  FROM ({queries}) q, index_centroids c)
WHERE o <= np
"""


CELL_INDEX_SEARCH_SQL = f"""
WITH e AS ({sql.cells_of(sql.CORPUS, keep='file_path, clip_embeddings')}),
q AS ({sql.VALID_QUERIES}),
p AS ({_probe_sql(sql.VALID_QUERIES, 'query_vector', '4')})
SELECT request_id, rank, file_path, cell, distance FROM (
  SELECT q.request_id, e.file_path, e.cell::INT AS cell,
         {sql.dist('q.query_vector', 'e.clip_embeddings')} AS distance,
         row_number() OVER (PARTITION BY q.request_id
                            ORDER BY {sql.dist('q.query_vector', 'e.clip_embeddings')}, e.file_path)::INT AS rank
  FROM q JOIN p USING (request_id) JOIN e ON e.cell = p.cell)
WHERE rank <= 10
"""

REQUEST_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM search_requests),
k AS (SELECT file_path, bool_or({sql.valid('clip_embeddings')}) AS ok FROM image_embeddings
      WHERE file_path IS NOT NULL GROUP BY file_path)
SELECT r.request_id, CASE
  WHEN r.query_vector IS NULL AND r.example_path IS NULL THEN 'no_query'
  WHEN r.query_vector IS NULL AND k.file_path IS NULL THEN 'unknown_example'
  WHEN r.query_vector IS NULL AND NOT k.ok THEN 'invalid_example'
  WHEN r.query_vector IS NOT NULL AND len(r.query_vector) <> 512 THEN 'bad_dimension'
  WHEN r.query_vector IS NOT NULL AND {sql.bad_element('r.query_vector')} THEN 'bad_element'
  WHEN r.k IS NULL OR r.k < 1 THEN 'bad_k'
  ELSE 'ok' END AS status
FROM r LEFT JOIN k ON k.file_path = r.example_path
"""

_ANSWERABLE = f"""
SELECT r.request_id, coalesce(r.query_vector, c.clip_embeddings) AS qvec, r.k, r.n_probe,
       r.path_prefix
FROM (SELECT DISTINCT * FROM search_requests) r
LEFT JOIN ({sql.CORPUS}) c ON c.file_path = r.example_path
WHERE r.k >= 1 AND {sql.valid('coalesce(r.query_vector, c.clip_embeddings)')}
"""

ANSWERED_REQUESTS_EXACT_SQL = f"""
SELECT request_id, rank, file_path, distance FROM (
  SELECT a.request_id, c.file_path, a.k, {sql.dist('a.qvec', 'c.clip_embeddings')} AS distance,
         row_number() OVER (PARTITION BY a.request_id
                            ORDER BY {sql.dist('a.qvec', 'c.clip_embeddings')}, c.file_path) AS rank
  FROM ({_ANSWERABLE}) a, ({sql.CORPUS}) c
  WHERE a.path_prefix IS NULL OR starts_with(c.file_path, a.path_prefix))
WHERE rank <= k
"""

ANSWERED_REQUESTS_INDEX_SQL = f"""
WITH a AS ({_ANSWERABLE}),
e AS ({sql.cells_of(sql.CORPUS, keep='file_path, clip_embeddings')}),
p AS ({_probe_sql('SELECT request_id, qvec, n_probe FROM a', 'qvec',
                  'least(coalesce(q.n_probe, 8), 64)')})
SELECT request_id, rank, file_path, distance FROM (
  SELECT a.request_id, e.file_path, a.k, {sql.dist('a.qvec', 'e.clip_embeddings')} AS distance,
         row_number() OVER (PARTITION BY a.request_id
                            ORDER BY {sql.dist('a.qvec', 'e.clip_embeddings')}, e.file_path) AS rank
  FROM a JOIN p USING (request_id) JOIN e ON e.cell = p.cell
  WHERE a.path_prefix IS NULL OR starts_with(e.file_path, a.path_prefix))
WHERE rank <= k
"""

REPLAYED_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, requested_at, example_path, query_vector, k, path_prefix FROM search_requests WHERE k >= 1),
changes AS (SELECT r.request_id, c.* FROM r JOIN embedding_changes c
            ON c._commit_timestamp <= r.requested_at AND c._change_type <> 'update_preimage'
            QUALIFY row_number() OVER (PARTITION BY r.request_id, c.file_path ORDER BY c._commit_version DESC,
                c._change_type = 'delete' DESC, c.id DESC, c.clip_embeddings IS NOT NULL DESC, len(c.clip_embeddings) DESC,
                c.clip_embeddings DESC) = 1),
held AS (SELECT request_id, file_path, clip_embeddings FROM changes WHERE _change_type <> 'delete' AND {sql.valid('clip_embeddings')}
         UNION ALL SELECT r.request_id, c.file_path, c.clip_embeddings FROM r, ({sql.CORPUS}) c
         WHERE NOT EXISTS (SELECT 1 FROM changes x WHERE x.request_id = r.request_id AND x.file_path = c.file_path)),
q AS (SELECT r.*, coalesce(r.query_vector, h.clip_embeddings) AS v
      FROM r LEFT JOIN held h ON h.request_id = r.request_id AND h.file_path = r.example_path)
SELECT request_id, rank, file_path, distance FROM (
  SELECT q.request_id, q.k, h.file_path, {sql.dist('q.v', 'h.clip_embeddings')} AS distance,
         row_number() OVER (PARTITION BY q.request_id ORDER BY {sql.dist('q.v', 'h.clip_embeddings')}, h.file_path)::INT AS rank
  FROM q JOIN held h USING (request_id)
  WHERE {sql.valid('q.v')} AND (q.path_prefix IS NULL OR starts_with(h.file_path, q.path_prefix))) WHERE rank <= k
"""
