"""k-means (Lloyd's algorithm) that starts from given centroids.

Spark ML's ``KMeans`` chooses its own starting centres, so retraining the
index cells from the current centroids is written as rounds of DataFrame work:
each round assigns every point to its nearest centroid (ties to the lower
cell) and emits per-partition partial sums, which are reduced per cell.  Only
the centroids (cells × dimension) travel to the driver between rounds, as in
Spark ML.  The points are checkpointed once so every round reads them without
recomputing their lineage.

A round also recomputes the previous round's assignment, so "no assignment
changed" is detected without storing assignments between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from imagelake.operators.vector_index import Centroids, _sq_dist
from imagelake.session import cut_lineage

PARTIAL_TYPE = StructType([
    StructField("cell", IntegerType()),
    StructField("points", LongType()),
    StructField("sum", ArrayType(DoubleType())),
    StructField("changed", LongType()),
])


def _assign(V: np.ndarray, C: np.ndarray) -> np.ndarray:
    return _sq_dist(V, C).argmin(axis=1)


def _round_fn(bc):
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, C, C_prev = bc.value
        n, dim = C.shape
        sums = np.zeros((n, dim))
        counts = np.zeros(n, dtype=np.int64)
        changed = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            V = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["v"].values])
            a = _assign(V, C)
            np.add.at(sums, a, V)
            counts += np.bincount(a, minlength=n)
            if C_prev is not None:
                changed += int((a != _assign(V, C_prev)).sum())
        yield pd.DataFrame({"cell": cells.astype("int32"), "points": counts,
                            "sum": list(sums), "changed": np.full(n, changed, dtype=np.int64)})
    return step


def _reduce_cell(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack([np.asarray(s, dtype=np.float64) for s in pdf["sum"].values]), axis=0)
    return pd.DataFrame({"cell": [int(pdf["cell"].iloc[0])], "points": [int(pdf["points"].sum())],
                         "sum": [total], "changed": [int(pdf["changed"].sum())]})


def kmeans_from(points: DataFrame, vector: str, init: Centroids, max_rounds: int = 20
                ) -> tuple[Centroids, np.ndarray, int]:
    """Run Lloyd rounds from ``init``.  Returns (centroids, points per cell in
    the last round, rounds run).  Empty cells keep their centroid."""
    spark = points.sparkSession
    pts = points.select(F.col(vector).cast("array<double>").alias("v")).transform(cut_lineage)
    cells = init.cells
    C = init.vectors.copy()
    C_prev = None
    counts = np.zeros(len(cells), dtype=np.int64)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        bc = spark.sparkContext.broadcast((cells, C, C_prev))
        partial = pts.mapInPandas(_round_fn(bc), PARTIAL_TYPE)
        reduced = partial.groupBy("cell").applyInPandas(_reduce_cell, PARTIAL_TYPE).collect()
        pos = {int(c): i for i, c in enumerate(cells)}
        new_C = C.copy()
        counts = np.zeros(len(cells), dtype=np.int64)
        for r in reduced:
            i = pos[int(r["cell"])]
            counts[i] = r["points"]
            if r["points"] > 0:
                new_C[i] = np.asarray(r["sum"], dtype=np.float64) / r["points"]
        # Every partition reports its change count on each of its cell rows,
        # so any one reduced row holds the total.
        total_changed = int(reduced[0]["changed"]) if reduced else 0
        bc.unpersist()
        C_prev, C = C, new_C
        if rounds > 1 and total_changed == 0:
            break
    return Centroids(cells, C), counts, rounds
