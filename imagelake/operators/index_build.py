"""Index builds and one-call searches over a keyed embedding table.

``build_index`` enforces the index contract before writing: keys must be
present and unique (a fault raises), binary metadata is refused, and rows with
faulty vectors are skipped and counted.  Cells come from given centroids, or
from k-means (Lloyd rounds) seeded with entries picked by a hash of their key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.functions.vectors import DEFAULT_DIM, is_valid_vector, vector_status
from imagelake.operators.kmeans import kmeans_from
from imagelake.operators.vector_index import (CellIndex, Centroids, choose_pivots,
                                              new_index_path, search, write_index)
from imagelake.session import cut_lineage, work_path


class KeyFault(ValueError):
    """The table breaks the index's key contract (null or repeated keys)."""


@dataclass
class BuildReport:
    index: CellIndex
    skipped: dict[str, int]


def build_index(df: DataFrame, path: str, key: str = "file_path",
                column: str = "clip_embeddings", dim: int = DEFAULT_DIM,
                centroids: Centroids | None = None, n_cells: int | None = None,
                metadata: tuple[str, ...] = ("id",), kmeans_rounds: int = 20) -> BuildReport:
    """Validate and write a keyed index of ``df`` under ``path``."""
    for col in metadata:
        if df.schema[col].dataType.typeName() == "binary":
            raise ValueError(f"metadata column {col} is binary; store a path instead")
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys")).first()
    if keys["null_keys"] or keys["repeated_keys"]:
        raise KeyFault(f"{keys['null_keys']} null and {keys['repeated_keys']} repeated keys")
    skipped = {r["fault"]: r["rows"] for r in
               df.select(vector_status(column, dim).alias("fault")).where(F.col("fault") != "ok")
               .groupBy("fault").agg(F.count(F.lit(1)).alias("rows")).collect()}
    entries = (df.where(is_valid_vector(column, dim)).select(key, column, *metadata)
               .transform(cut_lineage))
    if centroids is None:
        seeds = choose_pivots(entries, column, key, n_cells)
        centroids = seeds if n_cells is None else kmeans_from(entries, column, seeds,
                                                              kmeans_rounds)[0]
    return BuildReport(write_index(entries, centroids, path, key, column, metadata), skipped)


def knn_search(corpus: DataFrame, queries: DataFrame, k: int, metric: str = "l2",
               key: str = "file_path", column: str = "clip_embeddings",
               query_key: str = "request_id", query_vector: str = "query_vector") -> DataFrame:
    """Exact ``k`` nearest corpus rows per query: a temporary index over
    reference points from the corpus, searched with bound-pruned probing.
    Returns ``query_key, rank, key, cost`` (cost: L2 or cosine distance, or
    minus the dot product)."""
    entries = corpus.select(key, column, F.lit(0).cast("bigint").alias("id")).transform(cut_lineage)
    index = write_index(entries, choose_pivots(entries, column, key),
                        new_index_path(work_path(corpus.sparkSession, "search")), key, column)
    return search(index, queries, query_key=query_key, query_vector=query_vector, k=k,
                  metric=metric, exact=True).drop("cell")


def search_index(index: CellIndex, queries: DataFrame, k: int | str, n_probe: int | str = 8,
                 metric: str = "l2", query_key: str = "request_id",
                 query_vector: str = "query_vector",
                 metadata: tuple[str, ...] = ()) -> DataFrame:
    """Approximate ``k`` nearest index entries per query, probing only the
    ``n_probe`` cells whose centroids are nearest the query.  ``k`` and
    ``n_probe`` may name query columns.  Returns ``query_key, rank, key,
    cost`` plus the entries' ``metadata`` columns."""
    out = search(index, queries, query_key=query_key, query_vector=query_vector, k=k,
                 metric=metric, exact=False, n_probe=n_probe, payload=("cell", *metadata))
    return out.select(query_key, "rank", index.key, "cost", *metadata)
